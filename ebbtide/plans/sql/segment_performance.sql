-- Accuracy of stored churn scores of 2025-12-31 per stored segment (threshold 0.5).
WITH l AS (SELECT customer_id, CASE WHEN bool_or(order_date > TIMESTAMP '2025-12-31 00:00:00') THEN 0 ELSE 1 END AS churned FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers) AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-12-31 00:00:00' + INTERVAL 90 DAY GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-12-31 00:00:00')),
r AS (SELECT s.segment, p.churn_probability AS sc, l.churned AS y FROM predictions p JOIN l USING (customer_id)
      JOIN customer_segments s USING (customer_id) WHERE p.prediction_date = DATE '2025-12-31')
SELECT segment, CAST(count(*) AS BIGINT) AS n, avg(y) AS actual_rate, avg(CASE WHEN sc >= 0.5 THEN 1.0 ELSE 0.0 END) AS predicted_positive_rate,
  CASE WHEN sum(y) > 0 THEN count(*) FILTER (WHERE y = 1 AND sc >= 0.5) / sum(y) ELSE 0.0 END AS recall,
  CASE WHEN count(*) FILTER (WHERE sc >= 0.5) > 0 THEN count(*) FILTER (WHERE y = 1 AND sc >= 0.5) / count(*) FILTER (WHERE sc >= 0.5) ELSE 0.0 END AS precision
FROM r GROUP BY segment
