-- Child rows whose foreign key matches no parent row, per relation.
WITH rel AS (
  SELECT 'purchases.customer_id' AS relation, p.customer_id AS fk,
         p.customer_id IS NOT NULL AND p.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS orphan
  FROM purchases p
  UNION ALL
  SELECT 'interactions.customer_id', i.customer_id,
         i.customer_id IS NOT NULL AND i.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  FROM interactions i
  UNION ALL
  SELECT 'support_tickets.customer_id', s.customer_id,
         s.customer_id IS NOT NULL AND s.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  FROM support_tickets s
  UNION ALL
  SELECT 'purchases.product_id', p.product_id,
         p.product_id IS NOT NULL AND p.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  FROM purchases p)
SELECT relation, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE fk IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE orphan) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT CASE WHEN orphan THEN fk END) AS BIGINT) AS orphan_keys
FROM rel GROUP BY relation
