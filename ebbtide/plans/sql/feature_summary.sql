-- Summary statistics of recency, frequency, monetary value and tenure over all customers at 2025-12-31.
WITH c AS (SELECT customer_id, min(signup_date) AS signup FROM customers GROUP BY customer_id),
r AS (SELECT customer_id, max(order_date) AS last_order, count(*) AS n, sum(coalesce(amount, 0)) AS m FROM (SELECT DISTINCT * FROM purchases WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= TIMESTAMP '2025-12-31 00:00:00') GROUP BY customer_id),
f AS (SELECT CAST(floor((epoch_us(TIMESTAMP '2025-12-31 00:00:00') - epoch_us(r.last_order)) / 86400000000.0) AS DOUBLE) AS recency_days,
             CAST(coalesce(r.n, 0) AS DOUBLE) AS frequency, CAST(coalesce(r.m, 0) AS DOUBLE) AS monetary,
             CAST(floor((epoch_us(TIMESTAMP '2025-12-31 00:00:00') - epoch_us(CAST(c.signup AS TIMESTAMP))) / 86400000000.0) AS DOUBLE) AS tenure_days
      FROM c LEFT JOIN r USING (customer_id)),
l AS (SELECT 'recency_days' AS feature, recency_days AS v FROM f UNION ALL SELECT 'frequency', frequency FROM f
      UNION ALL SELECT 'monetary', monetary FROM f UNION ALL SELECT 'tenure_days', tenure_days FROM f)
SELECT feature, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY feature
