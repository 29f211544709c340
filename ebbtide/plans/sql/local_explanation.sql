-- Stored drivers of every explained customer ranked by absolute attribution, ties by feature name.
WITH d AS (SELECT customer_id, unnest(from_json(top_drivers_json, '[{"feature":"VARCHAR","shap_value":"DOUBLE","feature_value":"DOUBLE"}]')) AS e FROM customer_explanations)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY abs(e.shap_value) DESC, e.feature) AS INT) AS rank,
       e.feature AS feature, e.shap_value AS shap_value, e.feature_value AS feature_value
FROM d
