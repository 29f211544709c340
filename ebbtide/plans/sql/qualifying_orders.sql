-- Completed orders at or before 2025-12-31, exact repeated rows once.
SELECT DISTINCT order_id, customer_id, order_date, product_id, quantity, amount, discount
FROM purchases
WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
  AND order_date <= TIMESTAMP '2025-12-31 00:00:00'
