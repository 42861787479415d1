-- accuracy: reference result in DuckDB SQL over the raw tables.
WITH conf AS (
  SELECT model,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM predictions GROUP BY model
), m AS (
  SELECT *, tn + fp + fn + tp AS total, tn + fp AS n0, fn + tp AS n1,
    coalesce(tn / nullif(tn + fn, 0), 0) AS prec0, coalesce(tp / nullif(tp + fp, 0), 0) AS prec1,
    coalesce(tn / nullif(tn + fp, 0), 0) AS rec0, coalesce(tp / nullif(fn + tp, 0), 0) AS rec1
  FROM conf
), t AS (
  SELECT model, tn, fp, fn, tp,
    (tn + tp) / total AS accuracy,
    (n0 * prec0 + n1 * prec1) / total AS weighted_precision,
    (n0 * rec0 + n1 * rec1) / total AS weighted_recall,
    (n0 * coalesce(2 * prec0 * rec0 / nullif(prec0 + rec0, 0), 0)
     + n1 * coalesce(2 * prec1 * rec1 / nullif(prec1 + rec1, 0), 0)) / total AS weighted_f1
  FROM m
)
SELECT model, accuracy FROM t
