-- metrics_by_patient_group: reference result in DuckDB SQL over the raw tables; areas from mean ranks.
WITH latest AS (
  SELECT * FROM appointment_history WHERE appointment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY appointment_id
    ORDER BY run_id DESC, batch_no DESC, row_hash DESC, age DESC, scholarship DESC, hipertension DESC, diabetes DESC,
             alcoholism DESC, handcap DESC, sms_received DESC, wait_days DESC, label DESC, gender_encoded DESC,
             appointment_weekday DESC) = 1
), scored AS (
  SELECT p.model, p.label, p.prediction, p.raw_prediction[2] AS score, l.gender_encoded, l.scholarship, l.handcap, l.age
  FROM predictions p LEFT JOIN latest l ON p.appointment_id = l.appointment_id
), traits AS (
  SELECT model, label, prediction, score, 'gender_encoded' AS trait, CAST(gender_encoded AS BIGINT) AS value FROM scored
  UNION ALL SELECT model, label, prediction, score, 'scholarship', scholarship FROM scored
  UNION ALL SELECT model, label, prediction, score, 'handcap', handcap FROM scored
  UNION ALL SELECT model, label, prediction, score, 'age', age - age % 10 FROM scored
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY model, trait, value ORDER BY score)
    + (count(*) OVER (PARTITION BY model, trait, value, score) - 1) / 2.0 AS mean_rank
  FROM traits
), counts AS (
  SELECT model, trait, value, count(*) AS row_count, count(*) FILTER (WHERE label = 1) AS missed,
    count(*) FILTER (WHERE label = 0) AS attended, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS hits,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS false_alarms, sum(mean_rank) FILTER (WHERE label = 1) AS ranks
  FROM ranked GROUP BY model, trait, value
)
SELECT model, trait, value, row_count, missed, hits / nullif(missed, 0) AS recall_miss,
  false_alarms / nullif(attended, 0) AS false_alarm_rate,
  CAST((ranks - missed * (missed + 1) / 2) / nullif(missed * attended, 0) AS DOUBLE) AS auc_roc
FROM counts
