-- Summary statistics of completed revenue per buyer up to 2025-12-31.
WITH v AS (SELECT customer_id, sum(coalesce(amount, 0)) AS x FROM (SELECT DISTINCT * FROM purchases WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= TIMESTAMP '2025-12-31 00:00:00') GROUP BY customer_id)
SELECT CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max,
  CASE WHEN count(x) >= 3 AND stddev_samp(x) > 0 THEN skewness(x) END AS skew
FROM v
