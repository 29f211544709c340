-- Ten features that most raise and ten that most lower churn risk in the stored explanations.
WITH d AS (SELECT customer_id, unnest(from_json(top_drivers_json, '[{"feature":"VARCHAR","shap_value":"DOUBLE","feature_value":"DOUBLE"}]')) AS e FROM customer_explanations),
gi AS (SELECT e.feature AS feature, sum(abs(e.shap_value)) / (SELECT count(*) FROM customer_explanations) AS mean_abs_shap FROM d GROUP BY 1),
p AS (SELECT e.feature AS feature, e.feature_value AS x, e.shap_value AS y FROM d WHERE e.feature_value IS NOT NULL AND e.shap_value IS NOT NULL),
fd AS (SELECT feature, CASE WHEN count(*) < 2 THEN NULL WHEN stddev_pop(x) = 0 THEN 0.0 WHEN stddev_pop(y) = 0 THEN NULL
         ELSE covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS direction FROM p GROUP BY feature),
j AS (SELECT * FROM gi JOIN fd USING (feature)),
r AS (SELECT 'raises' AS side, CAST(row_number() OVER (ORDER BY mean_abs_shap DESC, feature) AS INT) AS rank, feature, mean_abs_shap, direction FROM j WHERE direction > 0
      UNION ALL
      SELECT 'lowers', CAST(row_number() OVER (ORDER BY direction, feature) AS INT), feature, mean_abs_shap, direction FROM j WHERE direction < 0)
SELECT * FROM r WHERE rank <= 10
