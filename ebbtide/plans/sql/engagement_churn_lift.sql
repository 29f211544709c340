-- Churn rate per equal-count band (1..5) of 90-day interaction count among customers active at 2025-12-31.
WITH l AS (
  SELECT customer_id, CASE WHEN bool_or(order_date > TIMESTAMP '2025-12-31 00:00:00') THEN 0 ELSE 1 END AS churned
  FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-12-31 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-12-31 00:00:00')),
i AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM interactions
        WHERE customer_id IS NOT NULL AND event_time > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY
          AND event_time <= TIMESTAMP '2025-12-31 00:00:00') GROUP BY customer_id),
p AS (SELECT l.customer_id, l.churned, CAST(coalesce(i.n, 0) AS BIGINT) AS x FROM l LEFT JOIN i USING (customer_id)),
r AS (SELECT *, row_number() OVER (ORDER BY x, customer_id) AS pos, count(*) OVER () AS n FROM p)
SELECT CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((pos - 1) * 5.0 / (n - 1)) AS INT)) END AS INT) AS band,
       CAST(count(*) AS BIGINT) AS customers, avg(x) AS mean_interactions_90d, avg(churned) AS churn_rate
FROM r GROUP BY 1
