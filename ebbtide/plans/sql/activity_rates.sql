-- Daily rates of orders, interactions and tickets before 2026-06-30, floored at 0.001; dormant customers get 0.001.
WITH c AS (SELECT customer_id, min(signup_date) AS signup FROM customers GROUP BY customer_id),
o AS (SELECT customer_id, count(*) AS n, max(order_date) AS last FROM (SELECT DISTINCT * FROM purchases
        WHERE order_date < TIMESTAMP '2026-06-30 00:00:00') GROUP BY customer_id),
i AS (SELECT customer_id, count(*) AS n, max(event_time) AS last FROM (SELECT DISTINCT * FROM interactions
        WHERE event_time < TIMESTAMP '2026-06-30 00:00:00') GROUP BY customer_id),
s AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM support_tickets
        WHERE created_at < TIMESTAMP '2026-06-30 00:00:00') GROUP BY customer_id),
j AS (SELECT c.customer_id, c.signup,
        greatest(CAST(floor((epoch_us(TIMESTAMP '2026-06-30 00:00:00') - epoch_us(CAST(c.signup AS TIMESTAMP))) / 86400000000.0) AS DOUBLE), 1) AS days,
        coalesce(o.n, 0) AS no, coalesce(i.n, 0) AS ni, coalesce(s.n, 0) AS ns,
        CASE WHEN o.last IS NULL THEN i.last WHEN i.last IS NULL THEN o.last ELSE greatest(o.last, i.last) END AS last
      FROM c LEFT JOIN o USING (customer_id) LEFT JOIN i USING (customer_id) LEFT JOIN s USING (customer_id)),
d AS (SELECT *, last IS NULL OR last < TIMESTAMP '2026-06-30 00:00:00' - INTERVAL 90 DAY OR signup IS NULL AS dormant FROM j)
SELECT customer_id,
  CASE WHEN dormant THEN 0.001 ELSE greatest(no / days, 0.001) END AS orders_per_day,
  CASE WHEN dormant THEN 0.001 ELSE greatest(ni / days, 0.001) END AS interactions_per_day,
  CASE WHEN dormant THEN 0.001 ELSE greatest(ns / days, 0.001) END AS support_per_day
FROM d
