-- best_model: reference result in DuckDB SQL over the raw tables.
WITH g AS (
  SELECT model, raw_prediction[2] AS score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
  FROM predictions GROUP BY model, score
), curve AS (
  SELECT *, sum(p) OVER w AS cp, sum(n) OVER w AS cn,
    sum(p) OVER (PARTITION BY model) AS tp_, sum(n) OVER (PARTITION BY model) AS tn_
  FROM g WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), steps AS (
  SELECT *, coalesce(lag(cp) OVER w, 0) AS cp0, coalesce(lag(cn) OVER w, 0) AS cn0,
    cp / (cp + cn) AS prec, coalesce(lag(cp / (cp + cn)) OVER w, cp / (cp + cn)) AS prec0
  FROM curve WINDOW w AS (PARTITION BY model ORDER BY score DESC)
), areas AS (
  SELECT model,
    CASE WHEN max(tp_) > 0 AND max(tn_) > 0 THEN sum((cn / tn_ - cn0 / tn_) * (cp / tp_ + cp0 / tp_) / 2) END AS auc_roc,
    CASE WHEN max(tp_) > 0 THEN sum((cp / tp_ - cp0 / tp_) * (prec + prec0) / 2) END AS auc_pr
  FROM steps GROUP BY model
)
, conf AS (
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
, cmp AS (
  SELECT t.model, a.auc_roc, a.auc_pr, t.weighted_f1, CASE t.model WHEN 'Logistic Regression' THEN 1 WHEN 'Random Forest' THEN 2 WHEN 'GBT' THEN 3 ELSE 4 END AS ord FROM t LEFT JOIN areas a USING (model)
), b AS (SELECT * FROM cmp ORDER BY auc_roc DESC NULLS LAST, ord, model LIMIT 1),
w AS (SELECT * FROM cmp ORDER BY auc_roc ASC NULLS LAST, ord, model LIMIT 1)
SELECT b.model AS best_model, w.model AS worst_model, b.auc_roc AS best_auc_roc, b.auc_pr AS best_auc_pr,
  b.weighted_f1 AS best_weighted_f1, b.auc_roc - w.auc_roc AS auc_gap
FROM b, w
