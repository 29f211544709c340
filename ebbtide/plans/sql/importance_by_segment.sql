-- Mean absolute attribution per segment for the eight most important stored features.
WITH d AS (SELECT customer_id, unnest(from_json(top_drivers_json, '[{"feature":"VARCHAR","shap_value":"DOUBLE","feature_value":"DOUBLE"}]')) AS e FROM customer_explanations),
gi AS (SELECT e.feature AS feature, sum(abs(e.shap_value)) AS s FROM d GROUP BY 1),
top AS (SELECT feature FROM gi ORDER BY s DESC, feature LIMIT 8),
m AS (SELECT x.customer_id, g.segment FROM customer_explanations x JOIN customer_segments g USING (customer_id)),
sizes AS (SELECT segment, count(*) AS customers FROM m GROUP BY segment),
sums AS (SELECT m.segment, d.e.feature AS feature, sum(abs(d.e.shap_value)) AS s FROM d JOIN m USING (customer_id)
         WHERE d.e.feature IN (SELECT feature FROM top) GROUP BY ALL)
SELECT z.segment, t.feature, CAST(z.customers AS BIGINT) AS customers, coalesce(u.s, 0) / z.customers AS mean_abs_shap
FROM sizes z CROSS JOIN top t LEFT JOIN sums u ON u.segment = z.segment AND u.feature = t.feature
