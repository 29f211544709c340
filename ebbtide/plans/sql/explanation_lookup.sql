-- Stored drivers of every explained customer in stored order.
SELECT customer_id, model_version, prediction_date, CAST(pos AS INT) AS position, e.feature AS feature,
       e.shap_value AS shap_value, e.feature_value AS feature_value
FROM (SELECT customer_id, model_version, prediction_date,
        unnest(from_json(top_drivers_json, '[{"feature":"VARCHAR","shap_value":"DOUBLE","feature_value":"DOUBLE"}]')) AS e,
        generate_subscripts(from_json(top_drivers_json, '[{"feature":"VARCHAR","shap_value":"DOUBLE","feature_value":"DOUBLE"}]'), 1) AS pos
      FROM customer_explanations)
