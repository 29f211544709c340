-- Realised churn at 2025-12-31 overall, by acquisition channel and by plan.
WITH l AS (SELECT customer_id, CASE WHEN bool_or(order_date > TIMESTAMP '2025-12-31 00:00:00') THEN 0 ELSE 1 END AS churned FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers) AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-12-31 00:00:00' + INTERVAL 90 DAY GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-12-31 00:00:00')),
c AS (SELECT customer_id, min(acquisition_channel) AS acquisition_channel, min(plan) AS plan FROM customers GROUP BY customer_id),
j AS (SELECT l.churned, c.acquisition_channel, c.plan FROM l JOIN c USING (customer_id)),
long AS (SELECT 'overall' AS dimension, 'all' AS value, churned FROM j
         UNION ALL SELECT 'acquisition_channel', acquisition_channel, churned FROM j
         UNION ALL SELECT 'plan', plan, churned FROM j)
SELECT dimension, value, CAST(count(*) AS BIGINT) AS customers, CAST(sum(churned) AS BIGINT) AS churned,
       sum(churned) / count(*) AS churn_rate
FROM long GROUP BY dimension, value
