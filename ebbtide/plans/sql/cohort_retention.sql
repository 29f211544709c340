-- Share of each signup-month cohort buying at each month of age 0..6, rounded half-even.
WITH c AS (SELECT customer_id, min(signup_date) AS signup FROM customers GROUP BY customer_id HAVING min(signup_date) IS NOT NULL),
sizes AS (SELECT strftime(signup, '%Y-%m') AS cohort, count(*) AS size FROM c GROUP BY 1),
a AS (SELECT DISTINCT strftime(c.signup, '%Y-%m') AS cohort,
        (year(p.order_date) * 12 + month(p.order_date)) - (year(c.signup) * 12 + month(c.signup)) AS age, p.customer_id
      FROM purchases p JOIN c USING (customer_id)
      WHERE p.status = 'completed' AND p.order_date IS NOT NULL)
SELECT a.cohort, CAST(a.age AS INT) AS age, CAST(count(*) AS BIGINT) AS buyers,
       round_even(count(*) * 100.0 / max(sizes.size), 2) AS retention_pct
FROM a JOIN sizes USING (cohort) WHERE a.age BETWEEN 0 AND 6 GROUP BY a.cohort, a.age
