-- Stored drift report at 2025-12-31: feature PSI of each model's training pool against the active customers, and PSI of the two newest stored score runs.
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
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-09-30 00:00:00')),
c5 AS (
  SELECT customer_id, min(signup_date) AS signup_date, min(country) AS country,
         min(acquisition_channel) AS acquisition_channel, min(plan) AS plan
  FROM customers GROUP BY customer_id),
o5 AS (SELECT DISTINCT * FROM purchases
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= TIMESTAMP '2025-12-31 00:00:00'),
q5 AS (SELECT * FROM o5 WHERE status = 'completed'),
oa5 AS (
  SELECT customer_id,
    count(*) AS total_order_count,
    count(*) FILTER (WHERE status IS DISTINCT FROM 'completed') AS non_qualifying_count,
    count(*) FILTER (WHERE status = 'completed') AS frequency,
    CAST(sum(CAST(CASE WHEN status = 'completed' THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS monetary,
    max(CASE WHEN status = 'completed' THEN order_date END) AS last_order,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 30 DAY) AS order_count_30d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 60 DAY) AS order_count_60d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY) AS order_count_90d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY) AS order_count_180d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 30 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_30d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 60 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_60d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_90d,
    CAST(sum(CAST(CASE WHEN status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(38,10))) AS DOUBLE) AS revenue_180d,
    count(*) FILTER (WHERE status = 'completed' AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY
                     AND order_date <= TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 30 DAY) AS baseline_orders
  FROM o5 GROUP BY customer_id),
g5 AS (
  SELECT customer_id, CAST(floor((epoch_us(order_date) - epoch_us(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date))) / 86400000000.0) AS BIGINT) AS gap
  FROM q5),
ia5 AS (SELECT customer_id, avg(gap) AS interval_mean_days,
              CASE WHEN count(gap) >= 2 THEN stddev_samp(gap) END AS interval_std_days
       FROM g5 GROUP BY customer_id),
ba5 AS (SELECT q5.customer_id, count(DISTINCT p.category) AS category_breadth
       FROM q5 JOIN (SELECT DISTINCT product_id, category FROM products WHERE category IS NOT NULL) p
         ON p.product_id = q5.product_id
       GROUP BY q5.customer_id),
sa5 AS (SELECT customer_id,
         count(*) FILTER (WHERE created_at > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY) AS ticket_count_90d,
         count(*) FILTER (WHERE created_at > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY) AS ticket_count_180d,
         count(*) FILTER (WHERE category = 'cancellation_request') AS cancellation_ticket_count
       FROM (SELECT DISTINCT * FROM support_tickets
             WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND created_at <= TIMESTAMP '2025-12-31 00:00:00')
       GROUP BY customer_id),
f5 AS (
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
  FROM c5 c LEFT JOIN oa5 oa USING (customer_id) LEFT JOIN ia5 ia USING (customer_id)
    LEFT JOIN ba5 ba USING (customer_id) LEFT JOIN sa5 sa USING (customer_id)),
e5 AS (SELECT DISTINCT customer_id FROM purchases WHERE status = 'completed'
      AND customer_id IN (SELECT customer_id FROM customers)
      AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-12-31 00:00:00'),
lc AS (
  SELECT 'tenure_days' AS feature, 'r' AS side, CAST(tenure_days AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'recency_days' AS feature, 'r' AS side, CAST(recency_days AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'frequency' AS feature, 'r' AS side, CAST(frequency AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'monetary' AS feature, 'r' AS side, CAST(monetary AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'order_count_30d' AS feature, 'r' AS side, CAST(order_count_30d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'order_count_60d' AS feature, 'r' AS side, CAST(order_count_60d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'order_count_90d' AS feature, 'r' AS side, CAST(order_count_90d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'order_count_180d' AS feature, 'r' AS side, CAST(order_count_180d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'revenue_30d' AS feature, 'r' AS side, CAST(revenue_30d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'revenue_60d' AS feature, 'r' AS side, CAST(revenue_60d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'revenue_90d' AS feature, 'r' AS side, CAST(revenue_90d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'revenue_180d' AS feature, 'r' AS side, CAST(revenue_180d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'recent_order_rate' AS feature, 'r' AS side, CAST(recent_order_rate AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'baseline_order_rate' AS feature, 'r' AS side, CAST(baseline_order_rate AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'engagement_ratio' AS feature, 'r' AS side, CAST(engagement_ratio AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'interval_mean_days' AS feature, 'r' AS side, CAST(interval_mean_days AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'interval_std_days' AS feature, 'r' AS side, CAST(interval_std_days AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'category_breadth' AS feature, 'r' AS side, CAST(category_breadth AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'ticket_count_90d' AS feature, 'r' AS side, CAST(ticket_count_90d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'ticket_count_180d' AS feature, 'r' AS side, CAST(ticket_count_180d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'cancellation_ticket_count' AS feature, 'r' AS side, CAST(cancellation_ticket_count AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'total_order_count' AS feature, 'r' AS side, CAST(total_order_count AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'non_qualifying_count' AS feature, 'r' AS side, CAST(non_qualifying_count AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'refund_cancel_rate' AS feature, 'r' AS side, CAST(refund_cancel_rate AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id) UNION ALL SELECT f.* FROM f4 f JOIN l4 USING (customer_id))
  UNION ALL SELECT 'tenure_days' AS feature, 'c' AS side, CAST(tenure_days AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'recency_days' AS feature, 'c' AS side, CAST(recency_days AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'frequency' AS feature, 'c' AS side, CAST(frequency AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'monetary' AS feature, 'c' AS side, CAST(monetary AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'order_count_30d' AS feature, 'c' AS side, CAST(order_count_30d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'order_count_60d' AS feature, 'c' AS side, CAST(order_count_60d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'order_count_90d' AS feature, 'c' AS side, CAST(order_count_90d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'order_count_180d' AS feature, 'c' AS side, CAST(order_count_180d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'revenue_30d' AS feature, 'c' AS side, CAST(revenue_30d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'revenue_60d' AS feature, 'c' AS side, CAST(revenue_60d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'revenue_90d' AS feature, 'c' AS side, CAST(revenue_90d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'revenue_180d' AS feature, 'c' AS side, CAST(revenue_180d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'recent_order_rate' AS feature, 'c' AS side, CAST(recent_order_rate AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'baseline_order_rate' AS feature, 'c' AS side, CAST(baseline_order_rate AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'engagement_ratio' AS feature, 'c' AS side, CAST(engagement_ratio AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'interval_mean_days' AS feature, 'c' AS side, CAST(interval_mean_days AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'interval_std_days' AS feature, 'c' AS side, CAST(interval_std_days AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'category_breadth' AS feature, 'c' AS side, CAST(category_breadth AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'ticket_count_90d' AS feature, 'c' AS side, CAST(ticket_count_90d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'ticket_count_180d' AS feature, 'c' AS side, CAST(ticket_count_180d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'cancellation_ticket_count' AS feature, 'c' AS side, CAST(cancellation_ticket_count AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'total_order_count' AS feature, 'c' AS side, CAST(total_order_count AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'non_qualifying_count' AS feature, 'c' AS side, CAST(non_qualifying_count AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'refund_cancel_rate' AS feature, 'c' AS side, CAST(refund_cancel_rate AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))),
lcf AS (SELECT * FROM lc WHERE v IS NOT NULL AND isfinite(v)),
lv AS (
  SELECT 'tenure_days' AS feature, 'r' AS side, CAST(tenure_days AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'recency_days' AS feature, 'r' AS side, CAST(recency_days AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'frequency' AS feature, 'r' AS side, CAST(frequency AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'monetary' AS feature, 'r' AS side, CAST(monetary AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'order_count_30d' AS feature, 'r' AS side, CAST(order_count_30d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'order_count_60d' AS feature, 'r' AS side, CAST(order_count_60d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'order_count_90d' AS feature, 'r' AS side, CAST(order_count_90d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'order_count_180d' AS feature, 'r' AS side, CAST(order_count_180d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'revenue_30d' AS feature, 'r' AS side, CAST(revenue_30d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'revenue_60d' AS feature, 'r' AS side, CAST(revenue_60d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'revenue_90d' AS feature, 'r' AS side, CAST(revenue_90d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'revenue_180d' AS feature, 'r' AS side, CAST(revenue_180d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'recent_order_rate' AS feature, 'r' AS side, CAST(recent_order_rate AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'baseline_order_rate' AS feature, 'r' AS side, CAST(baseline_order_rate AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'engagement_ratio' AS feature, 'r' AS side, CAST(engagement_ratio AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'interval_mean_days' AS feature, 'r' AS side, CAST(interval_mean_days AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'interval_std_days' AS feature, 'r' AS side, CAST(interval_std_days AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'category_breadth' AS feature, 'r' AS side, CAST(category_breadth AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'ticket_count_90d' AS feature, 'r' AS side, CAST(ticket_count_90d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'ticket_count_180d' AS feature, 'r' AS side, CAST(ticket_count_180d AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'cancellation_ticket_count' AS feature, 'r' AS side, CAST(cancellation_ticket_count AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'total_order_count' AS feature, 'r' AS side, CAST(total_order_count AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'non_qualifying_count' AS feature, 'r' AS side, CAST(non_qualifying_count AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'refund_cancel_rate' AS feature, 'r' AS side, CAST(refund_cancel_rate AS DOUBLE) AS v FROM (SELECT f.* FROM f0 f JOIN l0 USING (customer_id) UNION ALL SELECT f.* FROM f1 f JOIN l1 USING (customer_id) UNION ALL SELECT f.* FROM f2 f JOIN l2 USING (customer_id) UNION ALL SELECT f.* FROM f3 f JOIN l3 USING (customer_id))
  UNION ALL SELECT 'tenure_days' AS feature, 'c' AS side, CAST(tenure_days AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'recency_days' AS feature, 'c' AS side, CAST(recency_days AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'frequency' AS feature, 'c' AS side, CAST(frequency AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'monetary' AS feature, 'c' AS side, CAST(monetary AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'order_count_30d' AS feature, 'c' AS side, CAST(order_count_30d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'order_count_60d' AS feature, 'c' AS side, CAST(order_count_60d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'order_count_90d' AS feature, 'c' AS side, CAST(order_count_90d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'order_count_180d' AS feature, 'c' AS side, CAST(order_count_180d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'revenue_30d' AS feature, 'c' AS side, CAST(revenue_30d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'revenue_60d' AS feature, 'c' AS side, CAST(revenue_60d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'revenue_90d' AS feature, 'c' AS side, CAST(revenue_90d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'revenue_180d' AS feature, 'c' AS side, CAST(revenue_180d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'recent_order_rate' AS feature, 'c' AS side, CAST(recent_order_rate AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'baseline_order_rate' AS feature, 'c' AS side, CAST(baseline_order_rate AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'engagement_ratio' AS feature, 'c' AS side, CAST(engagement_ratio AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'interval_mean_days' AS feature, 'c' AS side, CAST(interval_mean_days AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'interval_std_days' AS feature, 'c' AS side, CAST(interval_std_days AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'category_breadth' AS feature, 'c' AS side, CAST(category_breadth AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'ticket_count_90d' AS feature, 'c' AS side, CAST(ticket_count_90d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'ticket_count_180d' AS feature, 'c' AS side, CAST(ticket_count_180d AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'cancellation_ticket_count' AS feature, 'c' AS side, CAST(cancellation_ticket_count AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'total_order_count' AS feature, 'c' AS side, CAST(total_order_count AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'non_qualifying_count' AS feature, 'c' AS side, CAST(non_qualifying_count AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))
  UNION ALL SELECT 'refund_cancel_rate' AS feature, 'c' AS side, CAST(refund_cancel_rate AS DOUBLE) AS v FROM (SELECT * FROM f5 WHERE customer_id IN (SELECT customer_id FROM e5))),
lvf AS (SELECT * FROM lv WHERE v IS NOT NULL AND isfinite(v)),
d AS (SELECT DISTINCT prediction_date FROM predictions ORDER BY prediction_date DESC LIMIT 2),
dd AS (SELECT max(prediction_date) AS cur, min(prediction_date) AS ref, count(*) AS n FROM d),
pl AS (
  SELECT m.metric_name, CASE WHEN p.prediction_date = dd.ref THEN 'r' ELSE 'c' END AS side,
         CASE m.metric_name WHEN 'churn_probability' THEN p.churn_probability ELSE p.predicted_clv END AS v
  FROM predictions p, dd, (VALUES ('churn_probability'), ('predicted_clv')) m(metric_name)
  WHERE dd.n = 2 AND p.prediction_date IN (dd.ref, dd.cur)),
plf AS (SELECT * FROM pl WHERE v IS NOT NULL AND isfinite(v)),
churnf_e AS (SELECT feature, list_sort(list_distinct(quantile_cont(v, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
      FROM lcf WHERE side = 'r' GROUP BY feature),
churnf_t AS (SELECT feature, count(*) FILTER (WHERE side = 'r') AS nr, count(*) FILTER (WHERE side = 'c') AS nc,
             avg(v) FILTER (WHERE side = 'r') AS reference_mean, avg(v) FILTER (WHERE side = 'c') AS current_mean
      FROM lcf GROUP BY feature),
churnf_b AS (SELECT l.feature, l.side, (SELECT count(*) FROM unnest(e.edges[2:len(e.edges) - 1]) u(edge) WHERE u.edge <= l.v) AS bin
      FROM lcf l JOIN churnf_e e USING (feature)),
churnf_grid AS (SELECT feature, len(edges) AS ne, unnest(range(0, greatest(len(edges) - 1, 1))) AS bin FROM churnf_e),
churnf_cells AS (SELECT g.feature, g.ne, t.nr, t.nc,
            count(b.bin) FILTER (WHERE b.side = 'r') / t.nr + 1e-6 AS rs,
            CASE WHEN t.nc > 0 THEN count(b.bin) FILTER (WHERE b.side = 'c') / t.nc ELSE 0 END + 1e-6 AS cs
          FROM churnf_grid g JOIN churnf_t t USING (feature) LEFT JOIN churnf_b b ON b.feature = g.feature AND b.bin = g.bin
          GROUP BY g.feature, g.bin, g.ne, t.nr, t.nc),
churnf_psi AS (SELECT feature, CASE WHEN max(nr) >= 10 AND max(nc) > 0 AND max(ne) >= 3 THEN sum((cs - rs) * ln(cs / rs)) ELSE 0.0 END AS psi
        FROM churnf_cells GROUP BY feature),
churnf AS (SELECT feature AS metric_name, p.psi, CASE WHEN p.psi < 0.10 THEN 'stable' WHEN p.psi < 0.25 THEN 'moderate' ELSE 'significant' END AS severity,
        t.reference_mean, t.current_mean FROM churnf_psi p JOIN churnf_t t USING (feature)),
clvf_e AS (SELECT feature, list_sort(list_distinct(quantile_cont(v, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
      FROM lvf WHERE side = 'r' GROUP BY feature),
clvf_t AS (SELECT feature, count(*) FILTER (WHERE side = 'r') AS nr, count(*) FILTER (WHERE side = 'c') AS nc,
             avg(v) FILTER (WHERE side = 'r') AS reference_mean, avg(v) FILTER (WHERE side = 'c') AS current_mean
      FROM lvf GROUP BY feature),
clvf_b AS (SELECT l.feature, l.side, (SELECT count(*) FROM unnest(e.edges[2:len(e.edges) - 1]) u(edge) WHERE u.edge <= l.v) AS bin
      FROM lvf l JOIN clvf_e e USING (feature)),
clvf_grid AS (SELECT feature, len(edges) AS ne, unnest(range(0, greatest(len(edges) - 1, 1))) AS bin FROM clvf_e),
clvf_cells AS (SELECT g.feature, g.ne, t.nr, t.nc,
            count(b.bin) FILTER (WHERE b.side = 'r') / t.nr + 1e-6 AS rs,
            CASE WHEN t.nc > 0 THEN count(b.bin) FILTER (WHERE b.side = 'c') / t.nc ELSE 0 END + 1e-6 AS cs
          FROM clvf_grid g JOIN clvf_t t USING (feature) LEFT JOIN clvf_b b ON b.feature = g.feature AND b.bin = g.bin
          GROUP BY g.feature, g.bin, g.ne, t.nr, t.nc),
clvf_psi AS (SELECT feature, CASE WHEN max(nr) >= 10 AND max(nc) > 0 AND max(ne) >= 3 THEN sum((cs - rs) * ln(cs / rs)) ELSE 0.0 END AS psi
        FROM clvf_cells GROUP BY feature),
clvf AS (SELECT feature AS metric_name, p.psi, CASE WHEN p.psi < 0.10 THEN 'stable' WHEN p.psi < 0.25 THEN 'moderate' ELSE 'significant' END AS severity,
        t.reference_mean, t.current_mean FROM clvf_psi p JOIN clvf_t t USING (feature)),
preds_e AS (SELECT metric_name, list_sort(list_distinct(quantile_cont(v, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
      FROM plf WHERE side = 'r' GROUP BY metric_name),
preds_t AS (SELECT metric_name, count(*) FILTER (WHERE side = 'r') AS nr, count(*) FILTER (WHERE side = 'c') AS nc,
             avg(v) FILTER (WHERE side = 'r') AS reference_mean, avg(v) FILTER (WHERE side = 'c') AS current_mean
      FROM plf GROUP BY metric_name),
preds_b AS (SELECT l.metric_name, l.side, (SELECT count(*) FROM unnest(e.edges[2:len(e.edges) - 1]) u(edge) WHERE u.edge <= l.v) AS bin
      FROM plf l JOIN preds_e e USING (metric_name)),
preds_grid AS (SELECT metric_name, len(edges) AS ne, unnest(range(0, greatest(len(edges) - 1, 1))) AS bin FROM preds_e),
preds_cells AS (SELECT g.metric_name, g.ne, t.nr, t.nc,
            count(b.bin) FILTER (WHERE b.side = 'r') / t.nr + 1e-6 AS rs,
            CASE WHEN t.nc > 0 THEN count(b.bin) FILTER (WHERE b.side = 'c') / t.nc ELSE 0 END + 1e-6 AS cs
          FROM preds_grid g JOIN preds_t t USING (metric_name) LEFT JOIN preds_b b ON b.metric_name = g.metric_name AND b.bin = g.bin
          GROUP BY g.metric_name, g.bin, g.ne, t.nr, t.nc),
preds_psi AS (SELECT metric_name, CASE WHEN max(nr) >= 10 AND max(nc) > 0 AND max(ne) >= 3 THEN sum((cs - rs) * ln(cs / rs)) ELSE 0.0 END AS psi
        FROM preds_cells GROUP BY metric_name),
preds AS (SELECT metric_name AS metric_name, p.psi, CASE WHEN p.psi < 0.10 THEN 'stable' WHEN p.psi < 0.25 THEN 'moderate' ELSE 'significant' END AS severity,
        t.reference_mean, t.current_mean FROM preds_psi p JOIN preds_t t USING (metric_name))
SELECT DATE '2025-12-31' AS report_date, 'churn' AS model_name, 'feature' AS kind, metric_name, psi, severity, reference_mean, current_mean FROM churnf
UNION ALL SELECT DATE '2025-12-31', 'churn', 'prediction', metric_name, psi, severity, reference_mean, current_mean FROM preds WHERE metric_name = 'churn_probability'
UNION ALL SELECT DATE '2025-12-31', 'clv', 'feature', metric_name, psi, severity, reference_mean, current_mean FROM clvf
UNION ALL SELECT DATE '2025-12-31', 'clv', 'prediction', metric_name, psi, severity, reference_mean, current_mean FROM preds WHERE metric_name = 'predicted_clv'
