-- Predicted against realised churn of 2025-12-31 by plan and acquisition channel.
WITH l AS (SELECT customer_id, CASE WHEN bool_or(order_date > TIMESTAMP '2025-12-31 00:00:00') THEN 0 ELSE 1 END AS churned FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers) AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-12-31 00:00:00' + INTERVAL 90 DAY GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-12-31 00:00:00')),
c AS (SELECT customer_id, min(acquisition_channel) AS acquisition_channel, min(plan) AS plan FROM customers GROUP BY customer_id),
r AS (SELECT p.churn_probability AS s, l.churned AS y, c.plan, c.acquisition_channel FROM predictions p JOIN l USING (customer_id)
      JOIN c USING (customer_id) WHERE p.prediction_date = DATE '2025-12-31'),
long AS (SELECT 'plan' AS dimension, plan AS value, s, y FROM r UNION ALL SELECT 'acquisition_channel', acquisition_channel, s, y FROM r)
SELECT dimension, value, CAST(count(*) AS BIGINT) AS customers, avg(s) AS mean_predicted, avg(y) AS actual_rate, avg(s) - avg(y) AS gap
FROM long GROUP BY dimension, value
