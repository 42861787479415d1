-- batch_manifest: reference result in DuckDB SQL over the raw tables.
SELECT d.delivery_id, d.file_name, CAST(ceil(count(a.line_no) / 10000) AS BIGINT) AS batch_count,
  count(a.line_no) AS line_count
FROM deliveries d LEFT JOIN appointments a USING (delivery_id) GROUP BY d.delivery_id, d.file_name
