-- Distinct categories bought up to 2025-12-31.
WITH c AS (
  SELECT customer_id, min(signup_date) AS signup_date, min(country) AS country,
         min(acquisition_channel) AS acquisition_channel, min(plan) AS plan
  FROM customers GROUP BY customer_id),
o AS (SELECT DISTINCT * FROM purchases
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= TIMESTAMP '2025-12-31 00:00:00'),
q AS (SELECT * FROM o WHERE status = 'completed'),
oa AS (
  SELECT customer_id,
    count(*) AS total_order_count,
    count(*) FILTER (WHERE status IS DISTINCT FROM 'completed') AS non_qualifying_count,
    count(*) FILTER (WHERE status = 'completed') AS frequency,
    sum(CASE WHEN status = 'completed' THEN coalesce(amount, 0) ELSE 0 END) AS monetary,
    max(CASE WHEN status = 'completed' THEN order_date END) AS last_order,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 30 DAY) AS order_count_30d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 60 DAY) AS order_count_60d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY) AS order_count_90d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY) AS order_count_180d,
    sum(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 30 DAY THEN coalesce(amount, 0) ELSE 0 END) AS revenue_30d,
    sum(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 60 DAY THEN coalesce(amount, 0) ELSE 0 END) AS revenue_60d,
    sum(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY THEN coalesce(amount, 0) ELSE 0 END) AS revenue_90d,
    sum(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY THEN coalesce(amount, 0) ELSE 0 END) AS revenue_180d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY
                     AND order_date <= TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 30 DAY) AS baseline_orders
  FROM o GROUP BY customer_id),
g AS (
  SELECT customer_id, CAST(floor((epoch_us(order_date) - epoch_us(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date))) / 86400000000.0) AS BIGINT) AS gap
  FROM q),
ia AS (SELECT customer_id, avg(gap) AS interval_mean_days,
              CASE WHEN count(gap) >= 2 THEN stddev_samp(gap) END AS interval_std_days
       FROM g GROUP BY customer_id),
ba AS (SELECT q.customer_id, count(DISTINCT p.category) AS category_breadth
       FROM q JOIN (SELECT DISTINCT product_id, category FROM products WHERE category IS NOT NULL) p
         ON p.product_id = q.product_id
       GROUP BY q.customer_id),
sa AS (SELECT customer_id,
         count(*) FILTER (WHERE created_at > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY) AS ticket_count_90d,
         count(*) FILTER (WHERE created_at > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY) AS ticket_count_180d,
         count(*) FILTER (WHERE category = 'cancellation_request') AS cancellation_ticket_count
       FROM (SELECT DISTINCT * FROM support_tickets
             WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND created_at <= TIMESTAMP '2025-12-31 00:00:00')
       GROUP BY customer_id),
f AS (
  SELECT c.customer_id, c.country, c.acquisition_channel, c.plan,
    CAST(floor((epoch_us(TIMESTAMP '2025-12-31 00:00:00') - epoch_us(CAST(c.signup_date AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS tenure_days,
    CAST(floor((epoch_us(TIMESTAMP '2025-12-31 00:00:00') - epoch_us(oa.last_order)) / 86400000000.0) AS BIGINT) AS recency_days,
    CAST(coalesce(oa.frequency, 0) AS BIGINT) AS frequency,
    CAST(coalesce(oa.monetary, 0) AS DOUBLE) AS monetary,
    CAST(coalesce(oa.order_count_30d, 0) AS BIGINT) AS order_count_30d,
    CAST(coalesce(oa.order_count_60d, 0) AS BIGINT) AS order_count_60d,
    CAST(coalesce(oa.order_count_90d, 0) AS BIGINT) AS order_count_90d,
    CAST(coalesce(oa.order_count_180d, 0) AS BIGINT) AS order_count_180d,
    CAST(coalesce(oa.revenue_30d, 0) AS DOUBLE) AS revenue_30d,
    CAST(coalesce(oa.revenue_60d, 0) AS DOUBLE) AS revenue_60d,
    CAST(coalesce(oa.revenue_90d, 0) AS DOUBLE) AS revenue_90d,
    CAST(coalesce(oa.revenue_180d, 0) AS DOUBLE) AS revenue_180d,
    coalesce(oa.order_count_30d, 0) / 30.0 AS recent_order_rate,
    coalesce(oa.baseline_orders, 0) / 150.0 AS baseline_order_rate,
    (coalesce(oa.order_count_30d, 0) / 30.0) / (coalesce(oa.baseline_orders, 0) / 150.0 + 0.001) AS engagement_ratio,
    CAST(ia.interval_mean_days AS DOUBLE) AS interval_mean_days,
    CAST(ia.interval_std_days AS DOUBLE) AS interval_std_days,
    CAST(coalesce(ba.category_breadth, 0) AS BIGINT) AS category_breadth,
    CAST(coalesce(sa.ticket_count_90d, 0) AS BIGINT) AS ticket_count_90d,
    CAST(coalesce(sa.ticket_count_180d, 0) AS BIGINT) AS ticket_count_180d,
    CAST(coalesce(sa.cancellation_ticket_count, 0) AS BIGINT) AS cancellation_ticket_count,
    CAST(coalesce(oa.total_order_count, 0) AS BIGINT) AS total_order_count,
    CAST(coalesce(oa.non_qualifying_count, 0) AS BIGINT) AS non_qualifying_count,
    CASE WHEN coalesce(oa.total_order_count, 0) > 0 THEN oa.non_qualifying_count / oa.total_order_count ELSE 0.0 END AS refund_cancel_rate
  FROM c LEFT JOIN oa USING (customer_id) LEFT JOIN ia USING (customer_id)
    LEFT JOIN ba USING (customer_id) LEFT JOIN sa USING (customer_id))
SELECT customer_id, category_breadth FROM f
