-- Revenue share of the floor(n*p) largest buyers for p = 10, 20, 50 percent.
WITH v AS (
  SELECT customer_id, sum(coalesce(amount, 0)) AS x
  FROM (SELECT DISTINCT * FROM purchases WHERE status = 'completed' AND customer_id IS NOT NULL
          AND order_date IS NOT NULL AND order_date <= TIMESTAMP '2025-12-31 00:00:00')
  GROUP BY customer_id),
r AS (SELECT x, row_number() OVER (ORDER BY x DESC, customer_id) AS pos, count(*) OVER () AS n, sum(x) OVER () AS total FROM v),
p AS (SELECT * FROM (VALUES (10), (20), (50)) t(top_pct))
SELECT CAST(p.top_pct AS INT) AS top_pct, CAST(floor(max(r.n) * p.top_pct / 100) AS BIGINT) AS buyers_in_top,
  CASE WHEN floor(max(r.n) * p.top_pct / 100) = 0 OR max(r.total) = 0 THEN 0.0
       ELSE sum(CASE WHEN r.pos <= floor(r.n * p.top_pct / 100) THEN r.x ELSE 0 END) / max(r.total) END AS top_share
FROM p, r GROUP BY p.top_pct
