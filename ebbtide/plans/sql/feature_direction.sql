-- Correlation of each stored feature value with its attribution.
WITH d AS (SELECT unnest(from_json(top_drivers_json, '[{"feature":"VARCHAR","shap_value":"DOUBLE","feature_value":"DOUBLE"}]')) AS e FROM customer_explanations),
p AS (SELECT e.feature AS feature, e.feature_value AS x, e.shap_value AS y FROM d WHERE e.feature_value IS NOT NULL AND e.shap_value IS NOT NULL)
SELECT feature, CAST(count(*) AS BIGINT) AS pairs,
  CASE WHEN count(*) < 2 THEN NULL WHEN stddev_pop(x) = 0 THEN 0.0 WHEN stddev_pop(y) = 0 THEN NULL
       ELSE covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS direction
FROM p GROUP BY feature
