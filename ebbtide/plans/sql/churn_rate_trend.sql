-- Eligible customers, churned customers and churn rate at each quarter end (90-day horizon).
WITH l AS (
  SELECT DATE '2024-03-31' AS cutoff, customer_id,
         CASE WHEN bool_or(order_date > TIMESTAMP '2024-03-31 00:00:00') THEN 0 ELSE 1 END AS churned
  FROM purchases
  WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2024-03-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2024-03-31 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2024-03-31 00:00:00')
  UNION ALL
  SELECT DATE '2024-06-30' AS cutoff, customer_id,
         CASE WHEN bool_or(order_date > TIMESTAMP '2024-06-30 00:00:00') THEN 0 ELSE 1 END AS churned
  FROM purchases
  WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2024-06-30 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2024-06-30 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2024-06-30 00:00:00')
  UNION ALL
  SELECT DATE '2024-09-30' AS cutoff, customer_id,
         CASE WHEN bool_or(order_date > TIMESTAMP '2024-09-30 00:00:00') THEN 0 ELSE 1 END AS churned
  FROM purchases
  WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2024-09-30 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2024-09-30 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2024-09-30 00:00:00')
  UNION ALL
  SELECT DATE '2024-12-31' AS cutoff, customer_id,
         CASE WHEN bool_or(order_date > TIMESTAMP '2024-12-31 00:00:00') THEN 0 ELSE 1 END AS churned
  FROM purchases
  WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2024-12-31 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2024-12-31 00:00:00')
  UNION ALL
  SELECT DATE '2025-03-31' AS cutoff, customer_id,
         CASE WHEN bool_or(order_date > TIMESTAMP '2025-03-31 00:00:00') THEN 0 ELSE 1 END AS churned
  FROM purchases
  WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-03-31 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-03-31 00:00:00')
  UNION ALL
  SELECT DATE '2025-06-30' AS cutoff, customer_id,
         CASE WHEN bool_or(order_date > TIMESTAMP '2025-06-30 00:00:00') THEN 0 ELSE 1 END AS churned
  FROM purchases
  WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-06-30 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-06-30 00:00:00')
  UNION ALL
  SELECT DATE '2025-09-30' AS cutoff, customer_id,
         CASE WHEN bool_or(order_date > TIMESTAMP '2025-09-30 00:00:00') THEN 0 ELSE 1 END AS churned
  FROM purchases
  WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2025-09-30 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-09-30 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-09-30 00:00:00')
  UNION ALL
  SELECT DATE '2025-12-31' AS cutoff, customer_id,
         CASE WHEN bool_or(order_date > TIMESTAMP '2025-12-31 00:00:00') THEN 0 ELSE 1 END AS churned
  FROM purchases
  WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-12-31 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-12-31 00:00:00')
  UNION ALL
  SELECT DATE '2026-03-31' AS cutoff, customer_id,
         CASE WHEN bool_or(order_date > TIMESTAMP '2026-03-31 00:00:00') THEN 0 ELSE 1 END AS churned
  FROM purchases
  WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2026-03-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2026-03-31 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2026-03-31 00:00:00'))
SELECT cutoff, CAST(count(*) AS BIGINT) AS eligible, CAST(sum(churned) AS BIGINT) AS churned,
       sum(churned) / count(*) AS churn_rate
FROM l GROUP BY cutoff
