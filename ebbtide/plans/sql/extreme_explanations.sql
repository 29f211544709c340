-- Stored drivers of the riskiest and safest explained customer of the newest scoring run.
WITH p AS (SELECT customer_id, churn_probability FROM predictions
           WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
             AND customer_id IN (SELECT customer_id FROM customer_explanations)),
pick AS (SELECT * FROM (SELECT 'highest' AS which, customer_id, churn_probability FROM p ORDER BY churn_probability DESC, customer_id LIMIT 1)
         UNION ALL SELECT * FROM (SELECT 'lowest', customer_id, churn_probability FROM p ORDER BY churn_probability, customer_id LIMIT 1)),
d AS (SELECT customer_id, unnest(from_json(top_drivers_json, '[{"feature":"VARCHAR","shap_value":"DOUBLE","feature_value":"DOUBLE"}]')) AS e FROM customer_explanations WHERE customer_id IN (SELECT customer_id FROM pick)),
r AS (SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY abs(e.shap_value) DESC, e.feature) AS INT) AS rank,
             e.feature AS feature, e.shap_value AS shap_value FROM d)
SELECT pick.which, pick.customer_id, pick.churn_probability, r.rank, r.feature, r.shap_value FROM pick JOIN r USING (customer_id)
