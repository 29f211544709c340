-- Each customer's newest 100 events of all kinds with readable descriptions.
WITH e AS (
  SELECT customer_id, order_date AS event_time, 'order' AS source, 0 AS o, order_id AS id,
         'order ' || coalesce(order_id, 'None') || ' (' || coalesce(status, 'None') || ')' AS description, amount
  FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  UNION ALL
  SELECT customer_id, event_time, 'interaction', 1, interaction_id,
         coalesce(event_type, 'None') || ' via ' || coalesce(channel, 'None'), CAST(NULL AS DOUBLE)
  FROM interactions WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
  UNION ALL
  SELECT customer_id, created_at, 'support', 2, ticket_id, 'ticket (' || coalesce(category, 'None') || ')', CAST(NULL AS DOUBLE)
  FROM support_tickets WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_time DESC, o, id, description, amount ASC NULLS FIRST) AS position,
             count(*) OVER (PARTITION BY customer_id) AS total_events FROM e)
SELECT customer_id, CAST(position AS INT) AS position, event_time, source, description, amount, CAST(total_events AS BIGINT) AS total_events
FROM r WHERE position <= 100
