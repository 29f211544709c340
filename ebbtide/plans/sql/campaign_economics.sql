-- Retention campaign economics per segment: cost 150, target 100 percent, uplift 15 percent.
WITH j AS (SELECT p.*, s.segment FROM predictions p JOIN customer_segments s USING (customer_id)
           WHERE p.prediction_date = (SELECT max(prediction_date) FROM predictions)),
g AS (SELECT segment, count(*) AS customers, avg(churn_probability) AS pr, avg(predicted_clv) AS v FROM j GROUP BY segment)
SELECT segment, customers * pr AS at_risk, customers * pr * 100 / 100.0 AS targeted,
       customers * pr * 100 / 100.0 * 15 / 100.0 AS retained,
       customers * pr * 100 / 100.0 * 15 / 100.0 * v - customers * pr * 100 / 100.0 * 150 AS net_value
FROM g
