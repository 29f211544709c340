-- Midnight of the newest event at or before 2026-07-01 across the three event tables.
WITH s AS (SELECT CAST(CAST(max(t) AS DATE) AS TIMESTAMP) AS t FROM (
  SELECT order_date AS t FROM purchases WHERE order_date <= TIMESTAMP '2026-07-01 00:00:00'
  UNION ALL SELECT event_time FROM interactions WHERE event_time <= TIMESTAMP '2026-07-01 00:00:00'
  UNION ALL SELECT created_at FROM support_tickets WHERE created_at <= TIMESTAMP '2026-07-01 00:00:00'))
SELECT t AS as_of FROM s
