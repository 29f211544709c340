-- Dashboard headline over the newest scoring run.
WITH s AS (SELECT * FROM predictions WHERE prediction_date = (SELECT max(prediction_date) FROM predictions))
SELECT (SELECT count(DISTINCT customer_id) FROM customers) AS total_customers,
  CAST(count(*) AS BIGINT) AS scored_customers,
  coalesce(avg(churn_probability), 0.0) AS mean_churn_probability,
  coalesce(avg(predicted_clv), 0.0) AS mean_predicted_clv,
  CAST(count(*) FILTER (WHERE churn_probability >= 0.5) AS BIGINT) AS high_risk_customers,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE churn_probability >= 0.5) / count(*) ELSE 0.0 END AS high_risk_share,
  coalesce(sum(predicted_clv) FILTER (WHERE churn_probability >= 0.5), 0.0) AS revenue_at_risk
FROM s
