-- Customers per stored segment.
SELECT segment, CAST(count(*) AS BIGINT) AS customers FROM customer_segments GROUP BY segment
