-- Metrics of the newest churn training run (latest trained_at, then largest run_id).
WITH r AS (SELECT * FROM model_runs WHERE model_name = 'churn' ORDER BY trained_at DESC, run_id DESC LIMIT 1),
m AS (SELECT r.*, unnest(json_keys(metrics_json)) AS metric FROM r)
SELECT model_name, run_id, model_version, trained_at, metric,
       CAST(json_extract(metrics_json, '$."' || metric || '"') AS DOUBLE) AS value
FROM m
