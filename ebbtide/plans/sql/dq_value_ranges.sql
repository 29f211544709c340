-- Rows with impossible amounts, quantities, discounts, prices or statuses.
SELECT
  (SELECT count(*) FROM purchases WHERE amount < 0) AS bad_amount,
  (SELECT count(*) FROM purchases WHERE quantity <= 0) AS bad_quantity,
  (SELECT count(*) FROM purchases WHERE discount < 0 OR discount > 1) AS bad_discount,
  (SELECT count(*) FROM products WHERE price <= 0) AS bad_price,
  (SELECT count(*) FROM purchases WHERE status IS NOT NULL AND status NOT IN ('completed', 'refunded', 'cancelled')) AS bad_status
