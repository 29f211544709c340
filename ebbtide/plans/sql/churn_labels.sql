-- Churn label of customers with a completed order in (t-180d, t], t = 2025-12-31, horizon 90 days.
SELECT customer_id,
       CAST(CASE WHEN bool_or(order_date > TIMESTAMP '2025-12-31 00:00:00') THEN 0 ELSE 1 END AS INT) AS churned
FROM purchases
WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
  AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY
  AND order_date <= TIMESTAMP '2025-12-31 00:00:00' + INTERVAL 90 DAY
GROUP BY customer_id
HAVING bool_or(order_date <= TIMESTAMP '2025-12-31 00:00:00')
