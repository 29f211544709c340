-- Newest-run churn scores in 20 equal bins, empty bins included.
WITH s AS (SELECT churn_probability AS p FROM predictions WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)),
b AS (SELECT least(CAST(floor(p * 20) AS INT), 19) AS bin, count(*) AS n FROM s GROUP BY 1)
SELECT CAST(g.bin AS INT) AS bin, g.bin / 20.0 AS lower, (g.bin + 1) / 20.0 AS upper, CAST(coalesce(b.n, 0) AS BIGINT) AS customers
FROM range(20) g(bin) LEFT JOIN b ON b.bin = g.bin
