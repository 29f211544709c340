-- The ten riskiest scored customers of each segment in the newest run.
SELECT * FROM (
  SELECT s.segment, CAST(row_number() OVER (PARTITION BY s.segment ORDER BY p.churn_probability DESC, p.customer_id) AS INT) AS rank,
         p.customer_id, p.churn_probability, p.predicted_clv
  FROM predictions p JOIN customer_segments s USING (customer_id)
  WHERE p.prediction_date = (SELECT max(prediction_date) FROM predictions))
WHERE rank <= 10
