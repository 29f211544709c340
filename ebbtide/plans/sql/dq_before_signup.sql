-- Events dated before midnight of their customer's earliest signup date.
WITH s AS (SELECT customer_id, min(signup_date) AS signup FROM customers GROUP BY customer_id HAVING min(signup_date) IS NOT NULL),
e AS (
  SELECT 'purchases' AS table_name, customer_id, order_date AS t FROM purchases
  UNION ALL SELECT 'interactions', customer_id, event_time FROM interactions
  UNION ALL SELECT 'support_tickets', customer_id, created_at FROM support_tickets),
b AS (SELECT e.table_name, e.customer_id FROM e JOIN s USING (customer_id)
      WHERE e.t IS NOT NULL AND e.t < CAST(s.signup AS TIMESTAMP))
SELECT t.table_name, CAST(count(b.customer_id) AS BIGINT) AS rows_before_signup,
       CAST(count(DISTINCT b.customer_id) AS BIGINT) AS customers_affected
FROM (VALUES ('purchases'), ('interactions'), ('support_tickets')) t(table_name)
LEFT JOIN b USING (table_name) GROUP BY t.table_name
