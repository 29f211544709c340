-- Overlap of the actual and predicted top tenth by value, 2025-12-31.
WITH l AS (SELECT customer_id, sum(CASE WHEN order_date > TIMESTAMP '2025-12-31 00:00:00' THEN coalesce(amount, 0) ELSE 0 END) AS future_clv FROM (SELECT DISTINCT * FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers) AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-12-31 00:00:00' + INTERVAL 180 DAY) GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-12-31 00:00:00')),
r AS (SELECT p.customer_id, p.predicted_clv AS yh, l.future_clv AS y FROM predictions p JOIN l USING (customer_id)
      WHERE p.prediction_date = DATE '2025-12-31'),
k AS (SELECT count(*) AS n, greatest(CAST(floor(count(*) * 0.1) AS BIGINT), 1) AS k FROM r),
a AS (SELECT customer_id FROM r ORDER BY y DESC, customer_id LIMIT (SELECT k FROM k)),
p AS (SELECT customer_id FROM r ORDER BY yh DESC, customer_id LIMIT (SELECT k FROM k))
SELECT (SELECT n FROM k) AS n, (SELECT k FROM k) AS k, CAST(count(*) AS BIGINT) AS overlap, count(*) / (SELECT k FROM k) AS capture
FROM a JOIN p USING (customer_id)
