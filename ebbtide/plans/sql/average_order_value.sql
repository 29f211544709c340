-- Average value of a completed order up to 2025-12-31, all customers.
SELECT CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(coalesce(amount, 0)), 0) AS DOUBLE) AS revenue,
       CASE WHEN count(*) > 0 THEN sum(coalesce(amount, 0)) / count(*) END AS aov
FROM (SELECT DISTINCT order_id, customer_id, order_date, product_id, quantity, amount, discount FROM purchases
      WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
        AND order_date <= TIMESTAMP '2025-12-31 00:00:00')
