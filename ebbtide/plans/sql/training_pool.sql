-- Churn snapshots at five quarter-end cutoffs, stacked.
WITH c0 AS (
  SELECT customer_id, min(signup_date) AS signup_date, min(country) AS country,
         min(acquisition_channel) AS acquisition_channel, min(plan) AS plan
  FROM customers GROUP BY customer_id),
o0 AS (SELECT DISTINCT * FROM purchases
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= TIMESTAMP '2024-09-30 00:00:00'),
q0 AS (SELECT * FROM o0 WHERE status = 'completed'),
oa0 AS (
  SELECT customer_id,
    count(*) AS total_order_count,
    count(*) FILTER (WHERE status IS DISTINCT FROM 'completed') AS non_qualifying_count,
    count(*) FILTER (WHERE status = 'completed') AS frequency,
    CAST(sum(CAST(CASE WHEN status = 'completed' THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS monetary,
    max(CASE WHEN status = 'completed' THEN order_date END) AS last_order,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2024-09-30 00:00:00' - INTERVAL 30 DAY) AS order_count_30d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2024-09-30 00:00:00' - INTERVAL 60 DAY) AS order_count_60d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2024-09-30 00:00:00' - INTERVAL 90 DAY) AS order_count_90d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2024-09-30 00:00:00' - INTERVAL 180 DAY) AS order_count_180d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2024-09-30 00:00:00' - INTERVAL 30 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_30d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2024-09-30 00:00:00' - INTERVAL 60 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_60d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2024-09-30 00:00:00' - INTERVAL 90 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_90d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2024-09-30 00:00:00' - INTERVAL 180 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_180d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2024-09-30 00:00:00' - INTERVAL 180 DAY
                     AND order_date <= TIMESTAMP '2024-09-30 00:00:00' - INTERVAL 30 DAY) AS baseline_orders
  FROM o0 GROUP BY customer_id),
g0 AS (
  SELECT customer_id, CAST(floor((epoch_us(order_date) - epoch_us(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date))) / 86400000000.0) AS BIGINT) AS gap
  FROM q0),
ia0 AS (SELECT customer_id, avg(gap) AS interval_mean_days,
              CASE WHEN count(gap) >= 2 THEN stddev_samp(gap) END AS interval_std_days
       FROM g0 GROUP BY customer_id),
ba0 AS (SELECT q0.customer_id, count(DISTINCT p.category) AS category_breadth
       FROM q0 JOIN (SELECT DISTINCT product_id, category FROM products WHERE category IS NOT NULL) p
         ON p.product_id = q0.product_id
       GROUP BY q0.customer_id),
sa0 AS (SELECT customer_id,
         count(*) FILTER (WHERE created_at > TIMESTAMP '2024-09-30 00:00:00' - INTERVAL 90 DAY) AS ticket_count_90d,
         count(*) FILTER (WHERE created_at > TIMESTAMP '2024-09-30 00:00:00' - INTERVAL 180 DAY) AS ticket_count_180d,
         count(*) FILTER (WHERE category = 'cancellation_request') AS cancellation_ticket_count
       FROM (SELECT DISTINCT * FROM support_tickets
             WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND created_at <= TIMESTAMP '2024-09-30 00:00:00')
       GROUP BY customer_id),
f0 AS (
  SELECT c.customer_id, c.country, c.acquisition_channel, c.plan,
    CAST(floor((epoch_us(TIMESTAMP '2024-09-30 00:00:00') - epoch_us(CAST(c.signup_date AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS tenure_days,
    CAST(floor((epoch_us(TIMESTAMP '2024-09-30 00:00:00') - epoch_us(oa.last_order)) / 86400000000.0) AS BIGINT) AS recency_days,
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
  FROM c0 c LEFT JOIN oa0 oa USING (customer_id) LEFT JOIN ia0 ia USING (customer_id)
    LEFT JOIN ba0 ba USING (customer_id) LEFT JOIN sa0 sa USING (customer_id)),
l0 AS (SELECT customer_id, CAST(CASE WHEN bool_or(order_date > TIMESTAMP '2024-09-30 00:00:00') THEN 0 ELSE 1 END AS INT) AS churned
  FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2024-09-30 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2024-09-30 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2024-09-30 00:00:00')),
c1 AS (
  SELECT customer_id, min(signup_date) AS signup_date, min(country) AS country,
         min(acquisition_channel) AS acquisition_channel, min(plan) AS plan
  FROM customers GROUP BY customer_id),
o1 AS (SELECT DISTINCT * FROM purchases
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= TIMESTAMP '2024-12-31 00:00:00'),
q1 AS (SELECT * FROM o1 WHERE status = 'completed'),
oa1 AS (
  SELECT customer_id,
    count(*) AS total_order_count,
    count(*) FILTER (WHERE status IS DISTINCT FROM 'completed') AS non_qualifying_count,
    count(*) FILTER (WHERE status = 'completed') AS frequency,
    CAST(sum(CAST(CASE WHEN status = 'completed' THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS monetary,
    max(CASE WHEN status = 'completed' THEN order_date END) AS last_order,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 30 DAY) AS order_count_30d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 60 DAY) AS order_count_60d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 90 DAY) AS order_count_90d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 180 DAY) AS order_count_180d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 30 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_30d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 60 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_60d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 90 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_90d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 180 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_180d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 180 DAY
                     AND order_date <= TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 30 DAY) AS baseline_orders
  FROM o1 GROUP BY customer_id),
g1 AS (
  SELECT customer_id, CAST(floor((epoch_us(order_date) - epoch_us(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date))) / 86400000000.0) AS BIGINT) AS gap
  FROM q1),
ia1 AS (SELECT customer_id, avg(gap) AS interval_mean_days,
              CASE WHEN count(gap) >= 2 THEN stddev_samp(gap) END AS interval_std_days
       FROM g1 GROUP BY customer_id),
ba1 AS (SELECT q1.customer_id, count(DISTINCT p.category) AS category_breadth
       FROM q1 JOIN (SELECT DISTINCT product_id, category FROM products WHERE category IS NOT NULL) p
         ON p.product_id = q1.product_id
       GROUP BY q1.customer_id),
sa1 AS (SELECT customer_id,
         count(*) FILTER (WHERE created_at > TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 90 DAY) AS ticket_count_90d,
         count(*) FILTER (WHERE created_at > TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 180 DAY) AS ticket_count_180d,
         count(*) FILTER (WHERE category = 'cancellation_request') AS cancellation_ticket_count
       FROM (SELECT DISTINCT * FROM support_tickets
             WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND created_at <= TIMESTAMP '2024-12-31 00:00:00')
       GROUP BY customer_id),
f1 AS (
  SELECT c.customer_id, c.country, c.acquisition_channel, c.plan,
    CAST(floor((epoch_us(TIMESTAMP '2024-12-31 00:00:00') - epoch_us(CAST(c.signup_date AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS tenure_days,
    CAST(floor((epoch_us(TIMESTAMP '2024-12-31 00:00:00') - epoch_us(oa.last_order)) / 86400000000.0) AS BIGINT) AS recency_days,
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
  FROM c1 c LEFT JOIN oa1 oa USING (customer_id) LEFT JOIN ia1 ia USING (customer_id)
    LEFT JOIN ba1 ba USING (customer_id) LEFT JOIN sa1 sa USING (customer_id)),
l1 AS (SELECT customer_id, CAST(CASE WHEN bool_or(order_date > TIMESTAMP '2024-12-31 00:00:00') THEN 0 ELSE 1 END AS INT) AS churned
  FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2024-12-31 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2024-12-31 00:00:00')),
c2 AS (
  SELECT customer_id, min(signup_date) AS signup_date, min(country) AS country,
         min(acquisition_channel) AS acquisition_channel, min(plan) AS plan
  FROM customers GROUP BY customer_id),
o2 AS (SELECT DISTINCT * FROM purchases
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= TIMESTAMP '2025-03-31 00:00:00'),
q2 AS (SELECT * FROM o2 WHERE status = 'completed'),
oa2 AS (
  SELECT customer_id,
    count(*) AS total_order_count,
    count(*) FILTER (WHERE status IS DISTINCT FROM 'completed') AS non_qualifying_count,
    count(*) FILTER (WHERE status = 'completed') AS frequency,
    CAST(sum(CAST(CASE WHEN status = 'completed' THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS monetary,
    max(CASE WHEN status = 'completed' THEN order_date END) AS last_order,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 30 DAY) AS order_count_30d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 60 DAY) AS order_count_60d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 90 DAY) AS order_count_90d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 180 DAY) AS order_count_180d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 30 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_30d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 60 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_60d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 90 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_90d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 180 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_180d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 180 DAY
                     AND order_date <= TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 30 DAY) AS baseline_orders
  FROM o2 GROUP BY customer_id),
g2 AS (
  SELECT customer_id, CAST(floor((epoch_us(order_date) - epoch_us(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date))) / 86400000000.0) AS BIGINT) AS gap
  FROM q2),
ia2 AS (SELECT customer_id, avg(gap) AS interval_mean_days,
              CASE WHEN count(gap) >= 2 THEN stddev_samp(gap) END AS interval_std_days
       FROM g2 GROUP BY customer_id),
ba2 AS (SELECT q2.customer_id, count(DISTINCT p.category) AS category_breadth
       FROM q2 JOIN (SELECT DISTINCT product_id, category FROM products WHERE category IS NOT NULL) p
         ON p.product_id = q2.product_id
       GROUP BY q2.customer_id),
sa2 AS (SELECT customer_id,
         count(*) FILTER (WHERE created_at > TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 90 DAY) AS ticket_count_90d,
         count(*) FILTER (WHERE created_at > TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 180 DAY) AS ticket_count_180d,
         count(*) FILTER (WHERE category = 'cancellation_request') AS cancellation_ticket_count
       FROM (SELECT DISTINCT * FROM support_tickets
             WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND created_at <= TIMESTAMP '2025-03-31 00:00:00')
       GROUP BY customer_id),
f2 AS (
  SELECT c.customer_id, c.country, c.acquisition_channel, c.plan,
    CAST(floor((epoch_us(TIMESTAMP '2025-03-31 00:00:00') - epoch_us(CAST(c.signup_date AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS tenure_days,
    CAST(floor((epoch_us(TIMESTAMP '2025-03-31 00:00:00') - epoch_us(oa.last_order)) / 86400000000.0) AS BIGINT) AS recency_days,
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
  FROM c2 c LEFT JOIN oa2 oa USING (customer_id) LEFT JOIN ia2 ia USING (customer_id)
    LEFT JOIN ba2 ba USING (customer_id) LEFT JOIN sa2 sa USING (customer_id)),
l2 AS (SELECT customer_id, CAST(CASE WHEN bool_or(order_date > TIMESTAMP '2025-03-31 00:00:00') THEN 0 ELSE 1 END AS INT) AS churned
  FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-03-31 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-03-31 00:00:00')),
c3 AS (
  SELECT customer_id, min(signup_date) AS signup_date, min(country) AS country,
         min(acquisition_channel) AS acquisition_channel, min(plan) AS plan
  FROM customers GROUP BY customer_id),
o3 AS (SELECT DISTINCT * FROM purchases
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= TIMESTAMP '2025-06-30 00:00:00'),
q3 AS (SELECT * FROM o3 WHERE status = 'completed'),
oa3 AS (
  SELECT customer_id,
    count(*) AS total_order_count,
    count(*) FILTER (WHERE status IS DISTINCT FROM 'completed') AS non_qualifying_count,
    count(*) FILTER (WHERE status = 'completed') AS frequency,
    CAST(sum(CAST(CASE WHEN status = 'completed' THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS monetary,
    max(CASE WHEN status = 'completed' THEN order_date END) AS last_order,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 30 DAY) AS order_count_30d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 60 DAY) AS order_count_60d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 90 DAY) AS order_count_90d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 180 DAY) AS order_count_180d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 30 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_30d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 60 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_60d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 90 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_90d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 180 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_180d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 180 DAY
                     AND order_date <= TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 30 DAY) AS baseline_orders
  FROM o3 GROUP BY customer_id),
g3 AS (
  SELECT customer_id, CAST(floor((epoch_us(order_date) - epoch_us(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date))) / 86400000000.0) AS BIGINT) AS gap
  FROM q3),
ia3 AS (SELECT customer_id, avg(gap) AS interval_mean_days,
              CASE WHEN count(gap) >= 2 THEN stddev_samp(gap) END AS interval_std_days
       FROM g3 GROUP BY customer_id),
ba3 AS (SELECT q3.customer_id, count(DISTINCT p.category) AS category_breadth
       FROM q3 JOIN (SELECT DISTINCT product_id, category FROM products WHERE category IS NOT NULL) p
         ON p.product_id = q3.product_id
       GROUP BY q3.customer_id),
sa3 AS (SELECT customer_id,
         count(*) FILTER (WHERE created_at > TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 90 DAY) AS ticket_count_90d,
         count(*) FILTER (WHERE created_at > TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 180 DAY) AS ticket_count_180d,
         count(*) FILTER (WHERE category = 'cancellation_request') AS cancellation_ticket_count
       FROM (SELECT DISTINCT * FROM support_tickets
             WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND created_at <= TIMESTAMP '2025-06-30 00:00:00')
       GROUP BY customer_id),
f3 AS (
  SELECT c.customer_id, c.country, c.acquisition_channel, c.plan,
    CAST(floor((epoch_us(TIMESTAMP '2025-06-30 00:00:00') - epoch_us(CAST(c.signup_date AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS tenure_days,
    CAST(floor((epoch_us(TIMESTAMP '2025-06-30 00:00:00') - epoch_us(oa.last_order)) / 86400000000.0) AS BIGINT) AS recency_days,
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
  FROM c3 c LEFT JOIN oa3 oa USING (customer_id) LEFT JOIN ia3 ia USING (customer_id)
    LEFT JOIN ba3 ba USING (customer_id) LEFT JOIN sa3 sa USING (customer_id)),
l3 AS (SELECT customer_id, CAST(CASE WHEN bool_or(order_date > TIMESTAMP '2025-06-30 00:00:00') THEN 0 ELSE 1 END AS INT) AS churned
  FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-06-30 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-06-30 00:00:00')),
c4 AS (
  SELECT customer_id, min(signup_date) AS signup_date, min(country) AS country,
         min(acquisition_channel) AS acquisition_channel, min(plan) AS plan
  FROM customers GROUP BY customer_id),
o4 AS (SELECT DISTINCT * FROM purchases
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= TIMESTAMP '2025-09-30 00:00:00'),
q4 AS (SELECT * FROM o4 WHERE status = 'completed'),
oa4 AS (
  SELECT customer_id,
    count(*) AS total_order_count,
    count(*) FILTER (WHERE status IS DISTINCT FROM 'completed') AS non_qualifying_count,
    count(*) FILTER (WHERE status = 'completed') AS frequency,
    CAST(sum(CAST(CASE WHEN status = 'completed' THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS monetary,
    max(CASE WHEN status = 'completed' THEN order_date END) AS last_order,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-09-30 00:00:00' - INTERVAL 30 DAY) AS order_count_30d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-09-30 00:00:00' - INTERVAL 60 DAY) AS order_count_60d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-09-30 00:00:00' - INTERVAL 90 DAY) AS order_count_90d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-09-30 00:00:00' - INTERVAL 180 DAY) AS order_count_180d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-09-30 00:00:00' - INTERVAL 30 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_30d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-09-30 00:00:00' - INTERVAL 60 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_60d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-09-30 00:00:00' - INTERVAL 90 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_90d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-09-30 00:00:00' - INTERVAL 180 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_180d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-09-30 00:00:00' - INTERVAL 180 DAY
                     AND order_date <= TIMESTAMP '2025-09-30 00:00:00' - INTERVAL 30 DAY) AS baseline_orders
  FROM o4 GROUP BY customer_id),
g4 AS (
  SELECT customer_id, CAST(floor((epoch_us(order_date) - epoch_us(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date))) / 86400000000.0) AS BIGINT) AS gap
  FROM q4),
ia4 AS (SELECT customer_id, avg(gap) AS interval_mean_days,
              CASE WHEN count(gap) >= 2 THEN stddev_samp(gap) END AS interval_std_days
       FROM g4 GROUP BY customer_id),
ba4 AS (SELECT q4.customer_id, count(DISTINCT p.category) AS category_breadth
       FROM q4 JOIN (SELECT DISTINCT product_id, category FROM products WHERE category IS NOT NULL) p
         ON p.product_id = q4.product_id
       GROUP BY q4.customer_id),
sa4 AS (SELECT customer_id,
         count(*) FILTER (WHERE created_at > TIMESTAMP '2025-09-30 00:00:00' - INTERVAL 90 DAY) AS ticket_count_90d,
         count(*) FILTER (WHERE created_at > TIMESTAMP '2025-09-30 00:00:00' - INTERVAL 180 DAY) AS ticket_count_180d,
         count(*) FILTER (WHERE category = 'cancellation_request') AS cancellation_ticket_count
       FROM (SELECT DISTINCT * FROM support_tickets
             WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND created_at <= TIMESTAMP '2025-09-30 00:00:00')
       GROUP BY customer_id),
f4 AS (
  SELECT c.customer_id, c.country, c.acquisition_channel, c.plan,
    CAST(floor((epoch_us(TIMESTAMP '2025-09-30 00:00:00') - epoch_us(CAST(c.signup_date AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS tenure_days,
    CAST(floor((epoch_us(TIMESTAMP '2025-09-30 00:00:00') - epoch_us(oa.last_order)) / 86400000000.0) AS BIGINT) AS recency_days,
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
  FROM c4 c LEFT JOIN oa4 oa USING (customer_id) LEFT JOIN ia4 ia USING (customer_id)
    LEFT JOIN ba4 ba USING (customer_id) LEFT JOIN sa4 sa USING (customer_id)),
l4 AS (SELECT customer_id, CAST(CASE WHEN bool_or(order_date > TIMESTAMP '2025-09-30 00:00:00') THEN 0 ELSE 1 END AS INT) AS churned
  FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2025-09-30 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-09-30 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-09-30 00:00:00'))
SELECT f.customer_id, TIMESTAMP '2024-09-30 00:00:00' AS snapshot_cutoff, tenure_days, recency_days, frequency, monetary, engagement_ratio, interval_mean_days, category_breadth, ticket_count_90d, refund_cancel_rate, l.churned FROM f0 f JOIN l0 l USING (customer_id)
UNION ALL
SELECT f.customer_id, TIMESTAMP '2024-12-31 00:00:00' AS snapshot_cutoff, tenure_days, recency_days, frequency, monetary, engagement_ratio, interval_mean_days, category_breadth, ticket_count_90d, refund_cancel_rate, l.churned FROM f1 f JOIN l1 l USING (customer_id)
UNION ALL
SELECT f.customer_id, TIMESTAMP '2025-03-31 00:00:00' AS snapshot_cutoff, tenure_days, recency_days, frequency, monetary, engagement_ratio, interval_mean_days, category_breadth, ticket_count_90d, refund_cancel_rate, l.churned FROM f2 f JOIN l2 l USING (customer_id)
UNION ALL
SELECT f.customer_id, TIMESTAMP '2025-06-30 00:00:00' AS snapshot_cutoff, tenure_days, recency_days, frequency, monetary, engagement_ratio, interval_mean_days, category_breadth, ticket_count_90d, refund_cancel_rate, l.churned FROM f3 f JOIN l3 l USING (customer_id)
UNION ALL
SELECT f.customer_id, TIMESTAMP '2025-09-30 00:00:00' AS snapshot_cutoff, tenure_days, recency_days, frequency, monetary, engagement_ratio, interval_mean_days, category_breadth, ticket_count_90d, refund_cancel_rate, l.churned FROM f4 f JOIN l4 l USING (customer_id)
