-- latest_per_appointment: reference result in DuckDB SQL over the raw tables.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY appointment_id
    ORDER BY run_id DESC, batch_no DESC, row_hash DESC, age DESC, scholarship DESC, hipertension DESC, diabetes DESC,
             alcoholism DESC, handcap DESC, sms_received DESC, wait_days DESC, label DESC, gender_encoded DESC,
             appointment_weekday DESC) AS rn
  FROM appointment_history WHERE appointment_id IS NOT NULL
)
SELECT appointment_id, row_hash, run_id, batch_no, age, scholarship, hipertension, diabetes, alcoholism, handcap,
       sms_received, wait_days, label, gender_encoded, appointment_weekday
FROM ranked WHERE rn = 1
