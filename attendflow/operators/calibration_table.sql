-- calibration_table: reference result in DuckDB SQL over the raw tables.
SELECT model, CAST(least(floor(probability[2] * 10), 9) AS INTEGER) AS band, count(*) AS row_count,
  avg(probability[2]) AS mean_predicted, avg(CAST(label AS DOUBLE)) AS observed_rate
FROM predictions GROUP BY 1, 2
