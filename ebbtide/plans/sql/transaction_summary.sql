-- Per buyer at 2025-12-31: repeat purchase days, recency and age in days, mean repeat-day spend.
WITH d AS (SELECT customer_id, CAST(order_date AS DATE) AS day, sum(coalesce(amount, 0)) AS spend FROM (SELECT DISTINCT * FROM purchases WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= TIMESTAMP '2025-12-31 00:00:00') GROUP BY ALL),
b AS (SELECT customer_id, count(*) AS n, min(day) AS first, max(day) AS last, sum(spend) AS total, arg_min(spend, day) AS first_spend
      FROM d GROUP BY customer_id)
SELECT customer_id, CAST(n - 1 AS BIGINT) AS x, CAST(last - first AS BIGINT) AS t_x, CAST(DATE '2025-12-31' - first AS BIGINT) AS T,
       CASE WHEN n > 1 THEN (total - first_spend) / (n - 1) ELSE 0.0 END AS m
FROM b
