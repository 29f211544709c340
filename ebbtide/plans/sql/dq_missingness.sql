-- Nulls per column of each raw table; required customer fields must have none.
WITH t AS (
  SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) - count(customer_id) AS n, count(customer_id) AS nn FROM customers
  UNION ALL SELECT 'customers', 'signup_date', count(*) - count(signup_date), count(signup_date) FROM customers
  UNION ALL SELECT 'customers', 'country', count(*) - count(country), count(country) FROM customers
  UNION ALL SELECT 'customers', 'acquisition_channel', count(*) - count(acquisition_channel), count(acquisition_channel) FROM customers
  UNION ALL SELECT 'customers', 'plan', count(*) - count(plan), count(plan) FROM customers
  UNION ALL SELECT 'products', 'product_id', count(*) - count(product_id), count(product_id) FROM products
  UNION ALL SELECT 'products', 'category', count(*) - count(category), count(category) FROM products
  UNION ALL SELECT 'products', 'price', count(*) - count(price), count(price) FROM products
  UNION ALL SELECT 'purchases', 'order_id', count(*) - count(order_id), count(order_id) FROM purchases
  UNION ALL SELECT 'purchases', 'customer_id', count(*) - count(customer_id), count(customer_id) FROM purchases
  UNION ALL SELECT 'purchases', 'order_date', count(*) - count(order_date), count(order_date) FROM purchases
  UNION ALL SELECT 'purchases', 'product_id', count(*) - count(product_id), count(product_id) FROM purchases
  UNION ALL SELECT 'purchases', 'quantity', count(*) - count(quantity), count(quantity) FROM purchases
  UNION ALL SELECT 'purchases', 'amount', count(*) - count(amount), count(amount) FROM purchases
  UNION ALL SELECT 'purchases', 'discount', count(*) - count(discount), count(discount) FROM purchases
  UNION ALL SELECT 'purchases', 'status', count(*) - count(status), count(status) FROM purchases
  UNION ALL SELECT 'interactions', 'interaction_id', count(*) - count(interaction_id), count(interaction_id) FROM interactions
  UNION ALL SELECT 'interactions', 'customer_id', count(*) - count(customer_id), count(customer_id) FROM interactions
  UNION ALL SELECT 'interactions', 'event_time', count(*) - count(event_time), count(event_time) FROM interactions
  UNION ALL SELECT 'interactions', 'event_type', count(*) - count(event_type), count(event_type) FROM interactions
  UNION ALL SELECT 'interactions', 'channel', count(*) - count(channel), count(channel) FROM interactions
  UNION ALL SELECT 'support_tickets', 'ticket_id', count(*) - count(ticket_id), count(ticket_id) FROM support_tickets
  UNION ALL SELECT 'support_tickets', 'customer_id', count(*) - count(customer_id), count(customer_id) FROM support_tickets
  UNION ALL SELECT 'support_tickets', 'created_at', count(*) - count(created_at), count(created_at) FROM support_tickets
  UNION ALL SELECT 'support_tickets', 'category', count(*) - count(category), count(category) FROM support_tickets)
SELECT table_name, column_name, CAST(n AS BIGINT) AS null_count, nn = 0 AS all_null,
       NOT (table_name = 'customers' AND column_name IN ('signup_date', 'country', 'acquisition_channel', 'plan') AND n > 0) AS required_ok
FROM t
