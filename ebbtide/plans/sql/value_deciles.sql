-- Stored value predictions of 2025-12-31 against realised value per decile of prediction.
WITH l AS (SELECT customer_id, sum(CASE WHEN order_date > TIMESTAMP '2025-12-31 00:00:00' THEN coalesce(amount, 0) ELSE 0 END) AS future_clv FROM (SELECT DISTINCT * FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers) AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-12-31 00:00:00' + INTERVAL 180 DAY) GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-12-31 00:00:00')),
r AS (SELECT p.customer_id, p.predicted_clv AS yh, l.future_clv AS y FROM predictions p JOIN l USING (customer_id)
      WHERE p.prediction_date = DATE '2025-12-31'),
b AS (SELECT *, row_number() OVER (ORDER BY yh, customer_id) AS pos, count(*) OVER () AS n FROM r)
SELECT CAST(CASE WHEN n = 1 THEN 0 ELSE greatest(1, CAST(ceil((pos - 1) * 10.0 / (n - 1)) AS INT)) - 1 END AS INT) AS decile,
       CAST(count(*) AS BIGINT) AS n, avg(yh) AS mean_predicted, avg(y) AS mean_actual
FROM b GROUP BY 1
