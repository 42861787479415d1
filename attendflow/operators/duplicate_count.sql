-- duplicate_count: reference result in DuckDB SQL over the raw tables.
SELECT delivery_id, count(*) AS line_count,
  CAST(count(DISTINCT appointment_id) + max(CASE WHEN appointment_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys,
  CAST(count(*) - count(DISTINCT appointment_id) - max(CASE WHEN appointment_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS duplicates
FROM appointments GROUP BY delivery_id
