-- Null and repeated keys per raw table.
WITH k AS (
  SELECT 'customers' AS table_name, 'customer_id' AS key_column, customer_id AS key FROM customers
  UNION ALL SELECT 'products', 'product_id', product_id FROM products
  UNION ALL SELECT 'purchases', 'order_id', order_id FROM purchases
  UNION ALL SELECT 'interactions', 'interaction_id', interaction_id FROM interactions
  UNION ALL SELECT 'support_tickets', 'ticket_id', ticket_id FROM support_tickets),
g AS (SELECT table_name, key_column, key, count(*) AS n FROM k GROUP BY ALL)
SELECT table_name, key_column,
  CAST(coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS BIGINT) AS null_keys,
  CAST(count(*) FILTER (WHERE key IS NOT NULL AND n > 1) AS BIGINT) AS repeated_keys,
  CAST(coalesce(sum(n) FILTER (WHERE key IS NOT NULL AND n > 1), 0) AS BIGINT) AS rows_in_repeats,
  coalesce(sum(n) FILTER (WHERE key IS NULL), 0) = 0 AND count(*) FILTER (WHERE key IS NOT NULL AND n > 1) = 0 AS passed
FROM g GROUP BY table_name, key_column
