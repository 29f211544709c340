-- Recency, frequency and monetary value per distinct customer at 2025-12-31.
WITH q AS (
  SELECT DISTINCT * FROM purchases
  WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
    AND order_date <= TIMESTAMP '2025-12-31 00:00:00'),
c AS (SELECT DISTINCT customer_id FROM customers)
SELECT c.customer_id,
       CAST(floor((epoch_us(TIMESTAMP '2025-12-31 00:00:00') - epoch_us(max(q.order_date))) / 86400000000.0) AS BIGINT) AS recency_days,
       CAST(count(q.order_id) AS BIGINT) AS frequency,
       CAST(coalesce(sum(coalesce(q.amount, 0)), 0) AS DOUBLE) AS monetary
FROM c LEFT JOIN q ON q.customer_id = c.customer_id
GROUP BY c.customer_id
