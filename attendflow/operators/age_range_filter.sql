-- age_range_filter: reference result in DuckDB SQL over the raw tables.
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(scheduled_day, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
          AND try_strptime(scheduled_day, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
         THEN try_strptime(scheduled_day, '%Y-%m-%dT%H:%M:%SZ') END AS s_at,
    CASE WHEN regexp_full_match(appointment_day, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
          AND try_strptime(appointment_day, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
         THEN try_strptime(appointment_day, '%Y-%m-%dT%H:%M:%SZ') END AS a_at
  FROM appointments
), lines AS (
  SELECT *,
    CAST(s_at AS DATE) AS s_date,
    CAST(a_at AS DATE) AS a_date,
    (scheduled_day IS NULL OR s_at IS NOT NULL) AS s_ok,
    (appointment_day IS NULL OR a_at IS NOT NULL) AS a_ok,
    (age IS NOT NULL AND age BETWEEN 0 AND 115) AS age_ok,
    (age IS NOT NULL AND age BETWEEN 0 AND 115)
      AND (scheduled_day IS NULL OR s_at IS NOT NULL)
      AND (appointment_day IS NULL OR a_at IS NOT NULL) AS is_valid,
    CAST(CAST(a_at AS DATE) - CAST(s_at AS DATE) AS INTEGER) AS raw_wait,
    CAST(CASE WHEN no_show IS NOT DISTINCT FROM 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS label,
    CAST(CASE WHEN gender IS NOT DISTINCT FROM 'F' THEN 1 ELSE 0 END AS INTEGER) AS gender_encoded,
    CAST(dayofweek(CAST(a_at AS DATE)) + 1 AS INTEGER) AS appointment_weekday,
    md5(concat(
      CASE WHEN patient_id IS NULL THEN 'N' ELSE 'V' || length(patient_id) || ':' || patient_id END,
      CASE WHEN appointment_id IS NULL THEN 'N' ELSE 'V' || length(CAST(appointment_id AS VARCHAR)) || ':' || CAST(appointment_id AS VARCHAR) END,
      CASE WHEN gender IS NULL THEN 'N' ELSE 'V' || length(gender) || ':' || gender END,
      CASE WHEN scheduled_day IS NULL THEN 'N' ELSE 'V' || length(scheduled_day) || ':' || scheduled_day END,
      CASE WHEN appointment_day IS NULL THEN 'N' ELSE 'V' || length(appointment_day) || ':' || appointment_day END,
      CASE WHEN age IS NULL THEN 'N' ELSE 'V' || length(CAST(age AS VARCHAR)) || ':' || CAST(age AS VARCHAR) END,
      CASE WHEN neighbourhood IS NULL THEN 'N' ELSE 'V' || length(neighbourhood) || ':' || neighbourhood END,
      CASE WHEN scholarship IS NULL THEN 'N' ELSE 'V' || length(CAST(scholarship AS VARCHAR)) || ':' || CAST(scholarship AS VARCHAR) END,
      CASE WHEN hipertension IS NULL THEN 'N' ELSE 'V' || length(CAST(hipertension AS VARCHAR)) || ':' || CAST(hipertension AS VARCHAR) END,
      CASE WHEN diabetes IS NULL THEN 'N' ELSE 'V' || length(CAST(diabetes AS VARCHAR)) || ':' || CAST(diabetes AS VARCHAR) END,
      CASE WHEN alcoholism IS NULL THEN 'N' ELSE 'V' || length(CAST(alcoholism AS VARCHAR)) || ':' || CAST(alcoholism AS VARCHAR) END,
      CASE WHEN handcap IS NULL THEN 'N' ELSE 'V' || length(CAST(handcap AS VARCHAR)) || ':' || CAST(handcap AS VARCHAR) END,
      CASE WHEN sms_received IS NULL THEN 'N' ELSE 'V' || length(CAST(sms_received AS VARCHAR)) || ':' || CAST(sms_received AS VARCHAR) END,
      CASE WHEN no_show IS NULL THEN 'N' ELSE 'V' || length(no_show) || ':' || no_show END
    )) AS row_hash,
    CAST(floor((row_number() OVER (PARTITION BY delivery_id ORDER BY line_no) - 1) / 10000) + 1 AS INTEGER) AS batch_no
  FROM parsed
)
SELECT delivery_id, line_no, age FROM lines WHERE age_ok
