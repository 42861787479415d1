-- csv_scan: reference result in DuckDB SQL over the raw tables.
WITH lines AS (
  SELECT *, CAST(floor((row_number() OVER (PARTITION BY delivery_id ORDER BY line_no) - 1) / 10000) + 1 AS INTEGER) AS batch_no
  FROM appointments
)
SELECT delivery_id, batch_no, line_no, patient_id, appointment_id, gender, scheduled_day, appointment_day, age,
  neighbourhood, scholarship, hipertension, diabetes, alcoholism, handcap, sms_received, no_show FROM lines
