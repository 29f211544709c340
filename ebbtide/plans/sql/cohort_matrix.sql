-- Cohort retention over all ages up to the largest age with a buyer, empty cells as zero.
WITH c AS (SELECT customer_id, min(signup_date) AS signup FROM customers GROUP BY customer_id HAVING min(signup_date) IS NOT NULL),
sizes AS (SELECT strftime(signup, '%Y-%m') AS cohort, count(*) AS size FROM c GROUP BY 1),
a AS (SELECT DISTINCT strftime(c.signup, '%Y-%m') AS cohort,
        (year(p.order_date) * 12 + month(p.order_date)) - (year(c.signup) * 12 + month(c.signup)) AS age, p.customer_id
      FROM purchases p JOIN c USING (customer_id) WHERE p.status = 'completed' AND p.order_date IS NOT NULL),
b AS (SELECT cohort, age, count(*) AS buyers FROM a WHERE age >= 0 GROUP BY ALL),
grid AS (SELECT cohort, size, unnest(range(0, (SELECT max(age) FROM b) + 1)) AS age FROM sizes)
SELECT g.cohort, CAST(g.age AS INT) AS age, CAST(coalesce(b.buyers, 0) AS BIGINT) AS buyers,
       coalesce(b.buyers, 0) * 100.0 / g.size AS retention_pct
FROM grid g LEFT JOIN b USING (cohort, age)
