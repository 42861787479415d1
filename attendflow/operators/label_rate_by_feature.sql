-- label_rate_by_feature: reference result in DuckDB SQL over the raw tables.
SELECT 'age' AS feature, CAST(age AS BIGINT) AS value, count(*) AS row_count, CAST(sum(label) AS BIGINT) AS missed, sum(label) / count(*) AS miss_rate FROM appointment_history GROUP BY age
UNION ALL
SELECT 'scholarship' AS feature, CAST(scholarship AS BIGINT) AS value, count(*) AS row_count, CAST(sum(label) AS BIGINT) AS missed, sum(label) / count(*) AS miss_rate FROM appointment_history GROUP BY scholarship
UNION ALL
SELECT 'hipertension' AS feature, CAST(hipertension AS BIGINT) AS value, count(*) AS row_count, CAST(sum(label) AS BIGINT) AS missed, sum(label) / count(*) AS miss_rate FROM appointment_history GROUP BY hipertension
UNION ALL
SELECT 'diabetes' AS feature, CAST(diabetes AS BIGINT) AS value, count(*) AS row_count, CAST(sum(label) AS BIGINT) AS missed, sum(label) / count(*) AS miss_rate FROM appointment_history GROUP BY diabetes
UNION ALL
SELECT 'alcoholism' AS feature, CAST(alcoholism AS BIGINT) AS value, count(*) AS row_count, CAST(sum(label) AS BIGINT) AS missed, sum(label) / count(*) AS miss_rate FROM appointment_history GROUP BY alcoholism
UNION ALL
SELECT 'handcap' AS feature, CAST(handcap AS BIGINT) AS value, count(*) AS row_count, CAST(sum(label) AS BIGINT) AS missed, sum(label) / count(*) AS miss_rate FROM appointment_history GROUP BY handcap
UNION ALL
SELECT 'sms_received' AS feature, CAST(sms_received AS BIGINT) AS value, count(*) AS row_count, CAST(sum(label) AS BIGINT) AS missed, sum(label) / count(*) AS miss_rate FROM appointment_history GROUP BY sms_received
UNION ALL
SELECT 'wait_days' AS feature, CAST(wait_days AS BIGINT) AS value, count(*) AS row_count, CAST(sum(label) AS BIGINT) AS missed, sum(label) / count(*) AS miss_rate FROM appointment_history GROUP BY wait_days
UNION ALL
SELECT 'gender_encoded' AS feature, CAST(gender_encoded AS BIGINT) AS value, count(*) AS row_count, CAST(sum(label) AS BIGINT) AS missed, sum(label) / count(*) AS miss_rate FROM appointment_history GROUP BY gender_encoded
UNION ALL
SELECT 'appointment_weekday' AS feature, CAST(appointment_weekday AS BIGINT) AS value, count(*) AS row_count, CAST(sum(label) AS BIGINT) AS missed, sum(label) / count(*) AS miss_rate FROM appointment_history GROUP BY appointment_weekday
