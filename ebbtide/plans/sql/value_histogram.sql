-- Equal-width histograms at 2025-12-31: revenue per buyer (60 bins); recency, frequency, monetary (40 bins).
WITH c AS (SELECT DISTINCT customer_id FROM customers),
r AS (SELECT customer_id, max(order_date) AS last_order, count(*) AS n, sum(coalesce(amount, 0)) AS m FROM (SELECT DISTINCT * FROM purchases WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= TIMESTAMP '2025-12-31 00:00:00') GROUP BY customer_id),
v AS (
  SELECT 'revenue' AS measure, CAST(m AS DOUBLE) AS value, 60 AS nb FROM r
  UNION ALL SELECT 'recency_days', CAST(floor((epoch_us(TIMESTAMP '2025-12-31 00:00:00') - epoch_us(r.last_order)) / 86400000000.0) AS DOUBLE), 40
    FROM c JOIN r USING (customer_id)
  UNION ALL SELECT 'frequency', CAST(coalesce(r.n, 0) AS DOUBLE), 40 FROM c LEFT JOIN r USING (customer_id)
  UNION ALL SELECT 'monetary', CAST(coalesce(r.m, 0) AS DOUBLE), 40 FROM c LEFT JOIN r USING (customer_id)),
b AS (SELECT measure, min(value) AS a, max(value) AS bb, max(nb) AS nb FROM v GROUP BY measure),
x AS (SELECT v.measure, CASE WHEN b.bb = b.a THEN 0 ELSE least(CAST(floor((v.value - b.a) * b.nb / (b.bb - b.a)) AS INT), b.nb - 1) END AS bin
      FROM v JOIN b USING (measure)),
cnt AS (SELECT measure, bin, count(*) AS n FROM x GROUP BY ALL),
grid AS (SELECT measure, a, bb, nb, unnest(range(0, nb)) AS bin FROM b)
SELECT g.measure, CAST(g.bin AS INT) AS bin, g.a + g.bin * (g.bb - g.a) / g.nb AS lower, g.a + (g.bin + 1) * (g.bb - g.a) / g.nb AS upper,
       CAST(coalesce(cnt.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN cnt USING (measure, bin)
