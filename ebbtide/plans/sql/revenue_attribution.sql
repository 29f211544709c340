-- Orders and revenue per month and kind of the customer's last interaction in the 30 days before each order.
WITH o AS (
  SELECT row_number() OVER () AS n, *
  FROM (SELECT DISTINCT order_id, customer_id, order_date, product_id, quantity, amount, discount
        FROM purchases WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date <= TIMESTAMP '2026-07-01 00:00:00')
), touched AS (
  SELECT o.n, any_value(o.order_date) AS order_date, any_value(o.amount) AS amount, count(i.event_time) AS touches,
         arg_max(row(i.event_type, i.channel), row(i.event_time, i.interaction_id)) FILTER (i.event_time IS NOT NULL) AS touch
  FROM o LEFT JOIN interactions i
    ON i.customer_id = o.customer_id AND i.event_time BETWEEN o.order_date - INTERVAL 30 DAY AND o.order_date
  GROUP BY o.n
), named AS (
  SELECT *, CASE WHEN touches = 0 THEN 'none' ELSE coalesce(nullif(lower(regexp_replace(touch[1], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ''), 'unknown') END AS event_type,
         CASE WHEN touches = 0 THEN 'none' ELSE coalesce(nullif(lower(regexp_replace(touch[2], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ''), 'unknown') END AS channel
  FROM touched
)
SELECT strftime(order_date, '%Y-%m') AS month, event_type, channel, count(*) AS orders, coalesce(sum(amount), 0) AS revenue
FROM named GROUP BY ALL
