-- Buyers above Q3 + 1.5 IQR of completed revenue per buyer at 2025-12-31.
WITH v AS (SELECT customer_id, sum(coalesce(amount, 0)) AS x FROM (SELECT DISTINCT * FROM purchases WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= TIMESTAMP '2025-12-31 00:00:00') GROUP BY customer_id),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v)
SELECT CAST(count(*) AS BIGINT) AS n, max(q1) AS q1, max(q3) AS q3, max(q3 + 1.5 * (q3 - q1)) AS fence,
  CAST(count(*) FILTER (WHERE x > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers,
  count(*) FILTER (WHERE x > q3 + 1.5 * (q3 - q1)) / count(*) AS outlier_share
FROM v, q
