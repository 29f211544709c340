-- Mean absolute stored attribution per feature over all stored explanations.
WITH d AS (SELECT customer_id, unnest(from_json(top_drivers_json, '[{"feature":"VARCHAR","shap_value":"DOUBLE","feature_value":"DOUBLE"}]')) AS e
           FROM customer_explanations)
SELECT e.feature AS feature, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers_listed,
       coalesce(sum(abs(e.shap_value)), 0) / (SELECT count(*) FROM customer_explanations) AS mean_abs_shap
FROM d GROUP BY e.feature
