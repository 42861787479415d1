-- scale_features: reference result in DuckDB SQL over the raw tables.
WITH usable AS (SELECT * FROM appointment_history WHERE age IS NOT NULL AND scholarship IS NOT NULL AND hipertension IS NOT NULL AND diabetes IS NOT NULL AND alcoholism IS NOT NULL AND handcap IS NOT NULL AND sms_received IS NOT NULL AND wait_days IS NOT NULL AND gender_encoded IS NOT NULL AND appointment_weekday IS NOT NULL)
SELECT 'age' AS feature, 1 AS position, stddev_samp(age) AS stddev, CASE WHEN stddev_samp(age) = 0 THEN 0.0 ELSE 1.0 / stddev_samp(age) END AS factor FROM usable
UNION ALL
SELECT 'scholarship' AS feature, 2 AS position, stddev_samp(scholarship) AS stddev, CASE WHEN stddev_samp(scholarship) = 0 THEN 0.0 ELSE 1.0 / stddev_samp(scholarship) END AS factor FROM usable
UNION ALL
SELECT 'hipertension' AS feature, 3 AS position, stddev_samp(hipertension) AS stddev, CASE WHEN stddev_samp(hipertension) = 0 THEN 0.0 ELSE 1.0 / stddev_samp(hipertension) END AS factor FROM usable
UNION ALL
SELECT 'diabetes' AS feature, 4 AS position, stddev_samp(diabetes) AS stddev, CASE WHEN stddev_samp(diabetes) = 0 THEN 0.0 ELSE 1.0 / stddev_samp(diabetes) END AS factor FROM usable
UNION ALL
SELECT 'alcoholism' AS feature, 5 AS position, stddev_samp(alcoholism) AS stddev, CASE WHEN stddev_samp(alcoholism) = 0 THEN 0.0 ELSE 1.0 / stddev_samp(alcoholism) END AS factor FROM usable
UNION ALL
SELECT 'handcap' AS feature, 6 AS position, stddev_samp(handcap) AS stddev, CASE WHEN stddev_samp(handcap) = 0 THEN 0.0 ELSE 1.0 / stddev_samp(handcap) END AS factor FROM usable
UNION ALL
SELECT 'sms_received' AS feature, 7 AS position, stddev_samp(sms_received) AS stddev, CASE WHEN stddev_samp(sms_received) = 0 THEN 0.0 ELSE 1.0 / stddev_samp(sms_received) END AS factor FROM usable
UNION ALL
SELECT 'wait_days' AS feature, 8 AS position, stddev_samp(wait_days) AS stddev, CASE WHEN stddev_samp(wait_days) = 0 THEN 0.0 ELSE 1.0 / stddev_samp(wait_days) END AS factor FROM usable
UNION ALL
SELECT 'gender_encoded' AS feature, 9 AS position, stddev_samp(gender_encoded) AS stddev, CASE WHEN stddev_samp(gender_encoded) = 0 THEN 0.0 ELSE 1.0 / stddev_samp(gender_encoded) END AS factor FROM usable
UNION ALL
SELECT 'appointment_weekday' AS feature, 10 AS position, stddev_samp(appointment_weekday) AS stddev, CASE WHEN stddev_samp(appointment_weekday) = 0 THEN 0.0 ELSE 1.0 / stddev_samp(appointment_weekday) END AS factor FROM usable
