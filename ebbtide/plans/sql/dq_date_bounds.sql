-- Signups and event times outside 2024-01-01 .. 2026-06-30.
SELECT 'customers' AS table_name, 'signup_date' AS column_name,
  CAST(count(*) FILTER (WHERE signup_date < DATE '2024-01-01' OR signup_date > DATE '2026-06-30') AS BIGINT) AS rows_outside,
  CAST(min(signup_date) AS TIMESTAMP) AS earliest, CAST(max(signup_date) AS TIMESTAMP) AS latest FROM customers
UNION ALL
SELECT 'purchases', 'order_date',
  count(*) FILTER (WHERE order_date < TIMESTAMP '2024-01-01' OR order_date >= TIMESTAMP '2026-07-01'),
  min(order_date), max(order_date) FROM purchases
UNION ALL
SELECT 'interactions', 'event_time',
  count(*) FILTER (WHERE event_time < TIMESTAMP '2024-01-01' OR event_time >= TIMESTAMP '2026-07-01'),
  min(event_time), max(event_time) FROM interactions
UNION ALL
SELECT 'support_tickets', 'created_at',
  count(*) FILTER (WHERE created_at < TIMESTAMP '2024-01-01' OR created_at >= TIMESTAMP '2026-07-01'),
  min(created_at), max(created_at) FROM support_tickets
