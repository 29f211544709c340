-- Pearson correlation of churn with ticket count and with recent30 / (prior150 / 5 + 0.1).
WITH l AS (SELECT customer_id, CASE WHEN bool_or(order_date > TIMESTAMP '2025-12-31 00:00:00') THEN 0 ELSE 1 END AS churned FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers) AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-12-31 00:00:00' + INTERVAL 90 DAY GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-12-31 00:00:00')),
o AS (SELECT customer_id,
        count(*) FILTER (WHERE order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 30 DAY) AS recent,
        count(*) FILTER (WHERE order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY
                           AND order_date <= TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 30 DAY) AS prior
      FROM (SELECT DISTINCT * FROM purchases WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= TIMESTAMP '2025-12-31 00:00:00') GROUP BY customer_id),
t AS (SELECT customer_id, count(*) AS tickets FROM (SELECT DISTINCT * FROM support_tickets
        WHERE customer_id IS NOT NULL AND created_at <= TIMESTAMP '2025-12-31 00:00:00') GROUP BY customer_id),
p AS (SELECT CAST(l.churned AS DOUBLE) AS y, CAST(coalesce(t.tickets, 0) AS DOUBLE) AS tc,
        coalesce(o.recent, 0) / (coalesce(o.prior, 0) / 5.0 + 0.1) AS ratio
      FROM l LEFT JOIN o USING (customer_id) LEFT JOIN t USING (customer_id))
SELECT 'ticket_count' AS measure, CAST(count(*) AS BIGINT) AS n,
  CASE WHEN stddev_pop(tc) > 0 AND stddev_pop(y) > 0 THEN covar_pop(tc, y) / (stddev_pop(tc) * stddev_pop(y)) END AS correlation FROM p
UNION ALL
SELECT 'order_ratio', count(*),
  CASE WHEN stddev_pop(ratio) > 0 AND stddev_pop(y) > 0 THEN covar_pop(ratio, y) / (stddev_pop(ratio) * stddev_pop(y)) END FROM p
