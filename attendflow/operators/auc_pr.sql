-- auc_pr: reference result in DuckDB SQL over the raw tables.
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
SELECT model, auc_pr FROM areas
