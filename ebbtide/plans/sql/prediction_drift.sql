-- PSI of stored scores: the second newest prediction date as reference, the newest as current.
WITH d AS (SELECT DISTINCT prediction_date FROM predictions ORDER BY prediction_date DESC LIMIT 2),
dd AS (SELECT max(prediction_date) AS cur, min(prediction_date) AS ref, count(*) AS n FROM d),
long AS (
  SELECT 'churn_probability' AS metric_name, CASE WHEN p.prediction_date = dd.ref THEN 'r' ELSE 'c' END AS side, churn_probability AS v
  FROM predictions p, dd WHERE dd.n = 2 AND p.prediction_date IN (dd.ref, dd.cur) AND isfinite(churn_probability)
  UNION ALL
  SELECT 'predicted_clv', CASE WHEN p.prediction_date = dd.ref THEN 'r' ELSE 'c' END, predicted_clv
  FROM predictions p, dd WHERE dd.n = 2 AND p.prediction_date IN (dd.ref, dd.cur) AND isfinite(predicted_clv)),
e AS (SELECT metric_name, list_sort(list_distinct(quantile_cont(v, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
      FROM long WHERE side = 'r' GROUP BY metric_name),
t AS (SELECT metric_name, count(*) FILTER (WHERE side = 'r') AS nr, count(*) FILTER (WHERE side = 'c') AS nc,
             avg(v) FILTER (WHERE side = 'r') AS reference_mean, avg(v) FILTER (WHERE side = 'c') AS current_mean
      FROM long GROUP BY metric_name),
b AS (SELECT l.metric_name, l.side, (SELECT count(*) FROM unnest(e.edges[2:len(e.edges) - 1]) u(edge) WHERE u.edge <= l.v) AS bin
      FROM long l JOIN e USING (metric_name)),
grid AS (SELECT metric_name, len(edges) AS ne, unnest(range(0, greatest(len(edges) - 1, 1))) AS bin FROM e),
cells AS (SELECT g.metric_name, g.ne, t.nr, t.nc,
            count(b.bin) FILTER (WHERE b.side = 'r') / t.nr + 1e-6 AS rs,
            count(b.bin) FILTER (WHERE b.side = 'c') / t.nc + 1e-6 AS cs
          FROM grid g JOIN t USING (metric_name) LEFT JOIN b ON b.metric_name = g.metric_name AND b.bin = g.bin
          GROUP BY g.metric_name, g.bin, g.ne, t.nr, t.nc),
psi AS (SELECT metric_name, CASE WHEN max(nr) >= 10 AND max(nc) > 0 AND max(ne) >= 3 THEN sum((cs - rs) * ln(cs / rs)) ELSE 0.0 END AS psi
        FROM cells GROUP BY metric_name)
SELECT metric_name, psi.psi,
       CASE WHEN psi.psi < 0.10 THEN 'stable' WHEN psi.psi < 0.25 THEN 'moderate' ELSE 'significant' END AS severity,
       t.reference_mean, t.current_mean
FROM psi JOIN t USING (metric_name)
