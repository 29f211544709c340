-- Stored events strictly before 2026-06-30, any status, repeats kept.
SELECT 'purchases' AS table_name, order_id AS event_id, customer_id, order_date AS event_time FROM purchases
  WHERE order_date < TIMESTAMP '2026-06-30 00:00:00'
UNION ALL SELECT 'interactions', interaction_id, customer_id, event_time FROM interactions
  WHERE event_time < TIMESTAMP '2026-06-30 00:00:00'
UNION ALL SELECT 'support_tickets', ticket_id, customer_id, created_at FROM support_tickets
  WHERE created_at < TIMESTAMP '2026-06-30 00:00:00'
