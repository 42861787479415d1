-- history_preview: reference result in DuckDB SQL over the raw tables.
SELECT row_hash, run_id, batch_no, appointment_id, age, scholarship, hipertension, diabetes, alcoholism, handcap, sms_received, wait_days, label, gender_encoded, appointment_weekday FROM appointment_history
ORDER BY appointment_id ASC NULLS LAST, run_id, batch_no, row_hash LIMIT 5
