-- Customers in total and those with a completed order in (2025-12-31 - 180 days, 2025-12-31].
WITH c AS (SELECT DISTINCT customer_id FROM customers),
e AS (SELECT DISTINCT customer_id FROM purchases
      WHERE status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY
        AND order_date <= TIMESTAMP '2025-12-31 00:00:00' AND customer_id IN (SELECT customer_id FROM c))
SELECT (SELECT count(*) FROM c) AS total_customers, (SELECT count(*) FROM e) AS eligible_customers,
       (SELECT count(*) FROM e) / (SELECT count(*) FROM c) AS eligible_share
