-- Newest stored churn drift report ranked by PSI within kind.
WITH d AS (SELECT * FROM drift_reports WHERE model_name = 'churn'
           AND report_date = (SELECT max(report_date) FROM drift_reports WHERE model_name = 'churn'))
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY psi DESC, metric_name) AS INT) AS rank, metric_name, psi,
       severity, reference_mean, current_mean, (SELECT bool_or(kind = 'prediction') FROM d) AS has_prediction_baseline
FROM d
