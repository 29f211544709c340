-- Rows, duplicate keys, all-null columns and null-cell percentage per raw table.
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(DISTINCT customer_id) AS BIGINT) AS duplicate_keys,
  count(customer_id) = 0 OR count(signup_date) = 0 OR count(country) = 0 OR count(acquisition_channel) = 0 OR count(plan) = 0 AS any_all_null_column,
  round_even(100.0 * (5 * count(*) - count(customer_id) - count(signup_date) - count(country) - count(acquisition_channel) - count(plan)) / (count(*) * 5), 3) AS null_cell_pct
FROM customers
UNION ALL
SELECT 'products', count(*), count(*) - count(DISTINCT product_id),
  count(product_id) = 0 OR count(category) = 0 OR count(price) = 0,
  round_even(100.0 * (3 * count(*) - count(product_id) - count(category) - count(price)) / (count(*) * 3), 3)
FROM products
UNION ALL
SELECT 'purchases', count(*), count(*) - count(DISTINCT order_id),
  count(order_id) = 0 OR count(customer_id) = 0 OR count(order_date) = 0 OR count(product_id) = 0 OR count(quantity) = 0 OR count(amount) = 0 OR count(discount) = 0 OR count(status) = 0,
  round_even(100.0 * (8 * count(*) - count(order_id) - count(customer_id) - count(order_date) - count(product_id) - count(quantity) - count(amount) - count(discount) - count(status)) / (count(*) * 8), 3)
FROM purchases
UNION ALL
SELECT 'interactions', count(*), count(*) - count(DISTINCT interaction_id),
  count(interaction_id) = 0 OR count(customer_id) = 0 OR count(event_time) = 0 OR count(event_type) = 0 OR count(channel) = 0,
  round_even(100.0 * (5 * count(*) - count(interaction_id) - count(customer_id) - count(event_time) - count(event_type) - count(channel)) / (count(*) * 5), 3)
FROM interactions
UNION ALL
SELECT 'support_tickets', count(*), count(*) - count(DISTINCT ticket_id),
  count(ticket_id) = 0 OR count(customer_id) = 0 OR count(created_at) = 0 OR count(category) = 0,
  round_even(100.0 * (4 * count(*) - count(ticket_id) - count(customer_id) - count(created_at) - count(category)) / (count(*) * 4), 3)
FROM support_tickets
