-- Completed revenue in (t, t+180d] of customers active in (t-180d, t], t = 2025-12-31.
WITH d AS (SELECT DISTINCT * FROM purchases
           WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
             AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY
             AND order_date <= TIMESTAMP '2025-12-31 00:00:00' + INTERVAL 180 DAY)
SELECT customer_id,
       CAST(sum(CASE WHEN order_date > TIMESTAMP '2025-12-31 00:00:00' THEN coalesce(amount, 0) ELSE 0 END) AS DOUBLE) AS future_clv
FROM d GROUP BY customer_id
HAVING bool_or(order_date <= TIMESTAMP '2025-12-31 00:00:00')
