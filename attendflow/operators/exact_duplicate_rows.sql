-- exact_duplicate_rows: reference result in DuckDB SQL over the raw tables.
SELECT delivery_id, min(line_no) AS first_line_no, count(*) AS copies
FROM appointments
GROUP BY delivery_id, patient_id, appointment_id, gender, scheduled_day, appointment_day, age,
         neighbourhood, scholarship, hipertension, diabetes, alcoholism, handcap, sms_received, no_show
HAVING count(*) >= 2
