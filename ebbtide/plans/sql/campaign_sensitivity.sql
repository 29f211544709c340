-- Campaign economics per segment at uplifts of 5 to 30 percent (cost 150, target 100 percent).
WITH j AS (SELECT p.*, s.segment FROM predictions p JOIN customer_segments s USING (customer_id)
           WHERE p.prediction_date = (SELECT max(prediction_date) FROM predictions)),
g AS (SELECT segment, count(*) AS customers, avg(churn_probability) AS pr, avg(predicted_clv) AS v FROM j GROUP BY segment),
u AS (SELECT * FROM (VALUES (5), (10), (15), (20), (25), (30)) t(uplift_pct))
SELECT g.segment, CAST(u.uplift_pct AS INT) AS uplift_pct,
       customers * pr * 100 / 100.0 * u.uplift_pct / 100.0 AS retained,
       customers * pr * 100 / 100.0 * u.uplift_pct / 100.0 * v - customers * pr * 100 / 100.0 * 150 AS net_value
FROM g CROSS JOIN u
