-- Customers and share per risk band of the newest run.
WITH s AS (SELECT churn_probability AS p FROM predictions WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)),
b AS (SELECT CASE WHEN p >= 0.75 THEN 'Critical' WHEN p >= 0.5 THEN 'High' WHEN p >= 0.25 THEN 'Watch' ELSE 'Healthy' END AS band,
             count(*) AS n FROM s GROUP BY 1)
SELECT g.band, CAST(coalesce(b.n, 0) AS BIGINT) AS customers,
       CASE WHEN (SELECT count(*) FROM s) = 0 THEN 0.0 ELSE coalesce(b.n, 0) / (SELECT count(*) FROM s) END AS share
FROM (VALUES ('Healthy'), ('Watch'), ('High'), ('Critical')) g(band) LEFT JOIN b USING (band)
