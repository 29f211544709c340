-- Row counts and freshness of the stored tables.
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(NULL AS TIMESTAMP) AS newest FROM customers
UNION ALL SELECT 'purchases', count(*), max(order_date) FROM purchases
UNION ALL SELECT 'interactions', count(*), NULL FROM interactions
UNION ALL SELECT 'support_tickets', count(*), NULL FROM support_tickets
UNION ALL SELECT 'predictions', count(*), CAST(max(prediction_date) AS TIMESTAMP) FROM predictions
