-- Newest-run scored customers and mean churn probability per plan.
WITH c AS (SELECT customer_id, min(plan) AS plan FROM customers GROUP BY customer_id)
SELECT 'plan' AS dimension, c.plan AS value, CAST(count(*) AS BIGINT) AS customers, avg(p.churn_probability) AS mean_churn_probability
FROM predictions p JOIN c USING (customer_id)
WHERE p.prediction_date = (SELECT max(prediction_date) FROM predictions)
GROUP BY c.plan
