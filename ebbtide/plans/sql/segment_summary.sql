-- Per segment over scored customers of the newest run: size, mean risk, mean value, share.
WITH j AS (SELECT p.*, s.segment FROM predictions p JOIN customer_segments s USING (customer_id)
           WHERE p.prediction_date = (SELECT max(prediction_date) FROM predictions))
SELECT segment, CAST(count(*) AS BIGINT) AS customers, avg(churn_probability) AS mean_churn_probability,
       avg(predicted_clv) AS mean_predicted_clv, count(*) / (SELECT count(*) FROM j) AS share
FROM j GROUP BY segment
