-- RFM quintile scores at 2025-12-31: bucket max(1, ceil((p-1)*5/(n-1))) of the 1-based position.
WITH q AS (
  SELECT DISTINCT * FROM purchases
  WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
    AND order_date <= TIMESTAMP '2025-12-31 00:00:00'),
c AS (SELECT DISTINCT customer_id FROM customers),
r AS (
  SELECT c.customer_id,
         CAST(floor((epoch_us(TIMESTAMP '2025-12-31 00:00:00') - epoch_us(max(q.order_date))) / 86400000000.0) AS BIGINT) AS recency_days,
         CAST(count(q.order_id) AS BIGINT) AS frequency,
         CAST(coalesce(sum(coalesce(q.amount, 0)), 0) AS DOUBLE) AS monetary
  FROM c LEFT JOIN q ON q.customer_id = c.customer_id GROUP BY c.customer_id),
fp AS (SELECT customer_id, row_number() OVER (ORDER BY frequency, customer_id) AS p, count(*) OVER () AS n FROM r),
mp AS (SELECT customer_id, row_number() OVER (ORDER BY monetary, customer_id) AS p, count(*) OVER () AS n FROM r),
rp AS (SELECT customer_id, row_number() OVER (ORDER BY recency_days, customer_id) AS p, count(*) OVER () AS n
       FROM r WHERE recency_days IS NOT NULL),
s AS (
  SELECT r.customer_id, r.recency_days, r.frequency, r.monetary,
    CASE WHEN r.recency_days IS NULL THEN 1 ELSE 6 - (CASE WHEN rp.n = 1 THEN 1 ELSE greatest(1, CAST(ceil((rp.p - 1) * 5.0 / (rp.n - 1)) AS INT)) END) END AS r_score,
    CASE WHEN r.recency_days IS NULL THEN 1 ELSE (CASE WHEN fp.n = 1 THEN 1 ELSE greatest(1, CAST(ceil((fp.p - 1) * 5.0 / (fp.n - 1)) AS INT)) END) END AS f_score,
    CASE WHEN r.recency_days IS NULL THEN 1 ELSE (CASE WHEN mp.n = 1 THEN 1 ELSE greatest(1, CAST(ceil((mp.p - 1) * 5.0 / (mp.n - 1)) AS INT)) END) END AS m_score
  FROM r JOIN fp USING (customer_id) JOIN mp USING (customer_id) LEFT JOIN rp USING (customer_id))
SELECT customer_id, recency_days, frequency, monetary, CAST(r_score AS INT) AS r_score,
       CAST(f_score AS INT) AS f_score, CAST(m_score AS INT) AS m_score,
       CAST(r_score + f_score + m_score AS INT) AS rfm_score
FROM s
