-- Interactions per customer in the last 30 and 90 days before 2025-12-31, by type and channel.
WITH i AS (SELECT DISTINCT * FROM interactions WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
             AND event_time <= TIMESTAMP '2025-12-31 00:00:00'),
a AS (SELECT customer_id,
        count(*) FILTER (WHERE event_time > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 30 DAY) AS interactions_30d,
        count(*) FILTER (WHERE event_time > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY) AS interactions_90d,
        count(*) FILTER (WHERE event_time > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY AND event_type = 'login') AS login_90d,
        count(*) FILTER (WHERE event_time > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY AND event_type = 'page_view') AS page_view_90d,
        count(*) FILTER (WHERE event_time > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY AND event_type = 'add_to_cart') AS add_to_cart_90d,
        count(*) FILTER (WHERE event_time > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY AND event_type = 'email_open') AS email_open_90d,
        count(*) FILTER (WHERE event_time > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY AND event_type = 'email_click') AS email_click_90d,
        count(*) FILTER (WHERE event_time > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY AND channel = 'web') AS web_90d,
        count(*) FILTER (WHERE event_time > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY AND channel = 'mobile_app') AS mobile_app_90d,
        count(*) FILTER (WHERE event_time > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 90 DAY AND channel = 'email') AS email_90d,
        max(event_time) AS last_event
      FROM i GROUP BY customer_id),
c AS (SELECT DISTINCT customer_id FROM customers)
SELECT c.customer_id,
  CAST(coalesce(interactions_30d, 0) AS BIGINT) AS interactions_30d, CAST(coalesce(interactions_90d, 0) AS BIGINT) AS interactions_90d,
  CAST(coalesce(login_90d, 0) AS BIGINT) AS login_90d, CAST(coalesce(page_view_90d, 0) AS BIGINT) AS page_view_90d,
  CAST(coalesce(add_to_cart_90d, 0) AS BIGINT) AS add_to_cart_90d, CAST(coalesce(email_open_90d, 0) AS BIGINT) AS email_open_90d,
  CAST(coalesce(email_click_90d, 0) AS BIGINT) AS email_click_90d, CAST(coalesce(web_90d, 0) AS BIGINT) AS web_90d,
  CAST(coalesce(mobile_app_90d, 0) AS BIGINT) AS mobile_app_90d, CAST(coalesce(email_90d, 0) AS BIGINT) AS email_90d,
  CAST(floor((epoch_us(TIMESTAMP '2025-12-31 00:00:00') - epoch_us(last_event)) / 86400000000.0) AS BIGINT) AS days_since_last_interaction
FROM c LEFT JOIN a USING (customer_id)
