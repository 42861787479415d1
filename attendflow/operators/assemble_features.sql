-- assemble_features: reference result in DuckDB SQL over the raw tables.
SELECT run_id, batch_no, appointment_id, label,
  [CAST(age AS DOUBLE), CAST(scholarship AS DOUBLE), CAST(hipertension AS DOUBLE), CAST(diabetes AS DOUBLE), CAST(alcoholism AS DOUBLE), CAST(handcap AS DOUBLE), CAST(sms_received AS DOUBLE), CAST(wait_days AS DOUBLE), CAST(gender_encoded AS DOUBLE), CAST(appointment_weekday AS DOUBLE)] AS features
FROM appointment_history WHERE age IS NOT NULL AND scholarship IS NOT NULL AND hipertension IS NOT NULL AND diabetes IS NOT NULL AND alcoholism IS NOT NULL AND handcap IS NOT NULL AND sms_received IS NOT NULL AND wait_days IS NOT NULL AND gender_encoded IS NOT NULL AND appointment_weekday IS NOT NULL
