-- First page (25 rows) of customers by newest churn probability, nulls last, ties by id.
WITH p AS (SELECT * FROM predictions WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)),
c AS (SELECT customer_id, min(plan) AS plan FROM customers GROUP BY customer_id),
x AS (SELECT c.customer_id, c.plan, s.segment, p.churn_probability, p.predicted_clv
      FROM c LEFT JOIN p USING (customer_id) LEFT JOIN customer_segments s USING (customer_id))
SELECT customer_id, plan, segment, churn_probability, predicted_clv, (SELECT count(*) FROM x) AS total
FROM x ORDER BY churn_probability DESC NULLS LAST, customer_id LIMIT 25
