-- Highest id number per topic across stored rows and pending messages with a text id; newest stored time.
WITH st AS (
  SELECT 'orders' AS topic, max(CASE WHEN regexp_full_match(substr(order_id, 2), '[0-9]+') THEN CAST(substr(order_id, 2) AS HUGEINT) END) AS m,
         max(order_date) AS newest FROM purchases
  UNION ALL SELECT 'interactions', max(CASE WHEN regexp_full_match(substr(interaction_id, 2), '[0-9]+') THEN CAST(substr(interaction_id, 2) AS HUGEINT) END),
         max(event_time) FROM interactions
  UNION ALL SELECT 'support-tickets', max(CASE WHEN regexp_full_match(substr(ticket_id, 2), '[0-9]+') THEN CAST(substr(ticket_id, 2) AS HUGEINT) END),
         max(created_at) FROM support_tickets),
msg AS (
  SELECT topic,
    CASE topic WHEN 'orders' THEN 'order_id' WHEN 'interactions' THEN 'interaction_id' ELSE 'ticket_id' END AS k, value
  FROM stream_messages),
pend AS (
  SELECT topic, max(CASE WHEN regexp_full_match(substr(id, 2), '[0-9]+') THEN CAST(substr(id, 2) AS HUGEINT) END) AS m
  FROM (SELECT topic, CASE WHEN regexp_matches(value, '"' || k || '"\s*:\s*"') AND json_valid(value)
                           THEN json_extract_string(value, '$.' || k) END AS id FROM msg)
  GROUP BY topic)
SELECT st.topic, CAST(coalesce(st.m, 0) AS BIGINT) AS stored_max, CAST(coalesce(pend.m, 0) AS BIGINT) AS pending_max,
       CAST(greatest(coalesce(st.m, 0), coalesce(pend.m, 0)) AS BIGINT) AS next_base, st.newest AS newest_event
FROM st LEFT JOIN pend USING (topic)
