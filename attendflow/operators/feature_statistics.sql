-- feature_statistics: reference result in DuckDB SQL over the raw tables.
SELECT 'age' AS feature, 1 AS position, count(age) AS non_null, avg(age) AS mean, stddev_samp(age) AS stddev, CAST(min(age) AS BIGINT) AS min_value, CAST(max(age) AS BIGINT) AS max_value FROM appointment_history
UNION ALL
SELECT 'scholarship' AS feature, 2 AS position, count(scholarship) AS non_null, avg(scholarship) AS mean, stddev_samp(scholarship) AS stddev, CAST(min(scholarship) AS BIGINT) AS min_value, CAST(max(scholarship) AS BIGINT) AS max_value FROM appointment_history
UNION ALL
SELECT 'hipertension' AS feature, 3 AS position, count(hipertension) AS non_null, avg(hipertension) AS mean, stddev_samp(hipertension) AS stddev, CAST(min(hipertension) AS BIGINT) AS min_value, CAST(max(hipertension) AS BIGINT) AS max_value FROM appointment_history
UNION ALL
SELECT 'diabetes' AS feature, 4 AS position, count(diabetes) AS non_null, avg(diabetes) AS mean, stddev_samp(diabetes) AS stddev, CAST(min(diabetes) AS BIGINT) AS min_value, CAST(max(diabetes) AS BIGINT) AS max_value FROM appointment_history
UNION ALL
SELECT 'alcoholism' AS feature, 5 AS position, count(alcoholism) AS non_null, avg(alcoholism) AS mean, stddev_samp(alcoholism) AS stddev, CAST(min(alcoholism) AS BIGINT) AS min_value, CAST(max(alcoholism) AS BIGINT) AS max_value FROM appointment_history
UNION ALL
SELECT 'handcap' AS feature, 6 AS position, count(handcap) AS non_null, avg(handcap) AS mean, stddev_samp(handcap) AS stddev, CAST(min(handcap) AS BIGINT) AS min_value, CAST(max(handcap) AS BIGINT) AS max_value FROM appointment_history
UNION ALL
SELECT 'sms_received' AS feature, 7 AS position, count(sms_received) AS non_null, avg(sms_received) AS mean, stddev_samp(sms_received) AS stddev, CAST(min(sms_received) AS BIGINT) AS min_value, CAST(max(sms_received) AS BIGINT) AS max_value FROM appointment_history
UNION ALL
SELECT 'wait_days' AS feature, 8 AS position, count(wait_days) AS non_null, avg(wait_days) AS mean, stddev_samp(wait_days) AS stddev, CAST(min(wait_days) AS BIGINT) AS min_value, CAST(max(wait_days) AS BIGINT) AS max_value FROM appointment_history
UNION ALL
SELECT 'gender_encoded' AS feature, 9 AS position, count(gender_encoded) AS non_null, avg(gender_encoded) AS mean, stddev_samp(gender_encoded) AS stddev, CAST(min(gender_encoded) AS BIGINT) AS min_value, CAST(max(gender_encoded) AS BIGINT) AS max_value FROM appointment_history
UNION ALL
SELECT 'appointment_weekday' AS feature, 10 AS position, count(appointment_weekday) AS non_null, avg(appointment_weekday) AS mean, stddev_samp(appointment_weekday) AS stddev, CAST(min(appointment_weekday) AS BIGINT) AS min_value, CAST(max(appointment_weekday) AS BIGINT) AS max_value FROM appointment_history
