-- class_weights: reference result in DuckDB SQL over the raw tables.
WITH c AS (SELECT label, count(*) AS row_count FROM appointment_history GROUP BY label),
t AS (SELECT sum(row_count) AS n FROM c)
SELECT label, row_count, n / (2.0 * row_count) AS class_weight, n / (2.0 * row_count) * row_count AS weight_total
FROM c, t
