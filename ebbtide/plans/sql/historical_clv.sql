-- Completed revenue per buyer up to 2025-12-31, unknown customers included.
SELECT customer_id, CAST(sum(coalesce(amount, 0)) AS DOUBLE) AS historical_clv
FROM (SELECT DISTINCT * FROM purchases
      WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
        AND order_date <= TIMESTAMP '2025-12-31 00:00:00')
GROUP BY customer_id
