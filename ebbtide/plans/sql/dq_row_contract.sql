-- Rows failing required-field, allowed-value or bound rules, counted per table, row key and rule.
WITH f AS (
  SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'customer_id:missing' AS rule FROM customers WHERE customer_id IS NULL
  UNION ALL SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'signup_date:missing' AS rule FROM customers WHERE signup_date IS NULL
  UNION ALL SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'country:missing' AS rule FROM customers WHERE country IS NULL
  UNION ALL SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'acquisition_channel:missing' AS rule FROM customers WHERE acquisition_channel IS NULL
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'acquisition_channel:not_allowed' FROM customers WHERE acquisition_channel IS NOT NULL AND acquisition_channel NOT IN ('organic', 'paid_search', 'social', 'affiliate', 'email', 'referral')
  UNION ALL SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'plan:missing' AS rule FROM customers WHERE plan IS NULL
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'plan:not_allowed' FROM customers WHERE plan IS NOT NULL AND plan NOT IN ('bronze', 'silver', 'gold')
  UNION ALL SELECT 'products' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'product_id:missing' AS rule FROM products WHERE product_id IS NULL
  UNION ALL SELECT 'products' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'category:missing' AS rule FROM products WHERE category IS NULL
  UNION ALL SELECT 'products' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'price:missing' AS rule FROM products WHERE price IS NULL
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'price:out_of_range' FROM products WHERE price IS NOT NULL AND NOT (price > 0)
  UNION ALL SELECT 'purchases' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'order_id:missing' AS rule FROM purchases WHERE order_id IS NULL
  UNION ALL SELECT 'purchases' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'customer_id:missing' AS rule FROM purchases WHERE customer_id IS NULL
  UNION ALL SELECT 'purchases' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'order_date:missing' AS rule FROM purchases WHERE order_date IS NULL
  UNION ALL SELECT 'purchases' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'product_id:missing' AS rule FROM purchases WHERE product_id IS NULL
  UNION ALL SELECT 'purchases' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'quantity:missing' AS rule FROM purchases WHERE quantity IS NULL
  UNION ALL SELECT 'purchases', CAST(order_id AS VARCHAR), 'quantity:out_of_range' FROM purchases WHERE quantity IS NOT NULL AND NOT (quantity > 0)
  UNION ALL SELECT 'purchases' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'amount:missing' AS rule FROM purchases WHERE amount IS NULL
  UNION ALL SELECT 'purchases', CAST(order_id AS VARCHAR), 'amount:out_of_range' FROM purchases WHERE amount IS NOT NULL AND NOT (amount >= 0)
  UNION ALL SELECT 'purchases' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'discount:missing' AS rule FROM purchases WHERE discount IS NULL
  UNION ALL SELECT 'purchases', CAST(order_id AS VARCHAR), 'discount:out_of_range' FROM purchases WHERE discount IS NOT NULL AND NOT (discount >= 0 AND discount <= 1)
  UNION ALL SELECT 'purchases' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'status:missing' AS rule FROM purchases WHERE status IS NULL
  UNION ALL SELECT 'purchases', CAST(order_id AS VARCHAR), 'status:not_allowed' FROM purchases WHERE status IS NOT NULL AND status NOT IN ('completed', 'refunded', 'cancelled')
  UNION ALL SELECT 'interactions' AS table_name, CAST(interaction_id AS VARCHAR) AS row_key, 'interaction_id:missing' AS rule FROM interactions WHERE interaction_id IS NULL
  UNION ALL SELECT 'interactions' AS table_name, CAST(interaction_id AS VARCHAR) AS row_key, 'customer_id:missing' AS rule FROM interactions WHERE customer_id IS NULL
  UNION ALL SELECT 'interactions' AS table_name, CAST(interaction_id AS VARCHAR) AS row_key, 'event_time:missing' AS rule FROM interactions WHERE event_time IS NULL
  UNION ALL SELECT 'interactions' AS table_name, CAST(interaction_id AS VARCHAR) AS row_key, 'event_type:missing' AS rule FROM interactions WHERE event_type IS NULL
  UNION ALL SELECT 'interactions', CAST(interaction_id AS VARCHAR), 'event_type:not_allowed' FROM interactions WHERE event_type IS NOT NULL AND event_type NOT IN ('login', 'page_view', 'add_to_cart', 'email_open', 'email_click')
  UNION ALL SELECT 'interactions' AS table_name, CAST(interaction_id AS VARCHAR) AS row_key, 'channel:missing' AS rule FROM interactions WHERE channel IS NULL
  UNION ALL SELECT 'interactions', CAST(interaction_id AS VARCHAR), 'channel:not_allowed' FROM interactions WHERE channel IS NOT NULL AND channel NOT IN ('web', 'mobile_app', 'email')
  UNION ALL SELECT 'support_tickets' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'ticket_id:missing' AS rule FROM support_tickets WHERE ticket_id IS NULL
  UNION ALL SELECT 'support_tickets' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'customer_id:missing' AS rule FROM support_tickets WHERE customer_id IS NULL
  UNION ALL SELECT 'support_tickets' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'created_at:missing' AS rule FROM support_tickets WHERE created_at IS NULL
  UNION ALL SELECT 'support_tickets' AS table_name, CAST(ticket_id AS VARCHAR) AS row_key, 'category:missing' AS rule FROM support_tickets WHERE category IS NULL
  UNION ALL SELECT 'support_tickets', CAST(ticket_id AS VARCHAR), 'category:not_allowed' FROM support_tickets WHERE category IS NOT NULL AND category NOT IN ('billing', 'shipping', 'product_issue', 'cancellation_request', 'general'))
SELECT table_name, row_key, rule, CAST(count(*) AS BIGINT) AS failures FROM f GROUP BY ALL
