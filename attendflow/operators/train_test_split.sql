-- train_test_split: reference result in DuckDB SQL over the raw tables.
SELECT row_hash, run_id, batch_no, appointment_id, CASE WHEN appointment_id IS NULL THEN 'train' WHEN (('0x' || substr(md5(CAST(appointment_id AS VARCHAR) || ':42'), 1, 8))::BIGINT) % 10000 < 8000 THEN 'train' ELSE 'test' END AS side FROM appointment_history
