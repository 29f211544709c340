-- Churn rate per quartile bin of recent30 / (prior150 / 5 + 0.1); right-closed bins, equal edges merged.
WITH l AS (SELECT customer_id, CASE WHEN bool_or(order_date > TIMESTAMP '2025-12-31 00:00:00') THEN 0 ELSE 1 END AS churned FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers) AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-12-31 00:00:00' + INTERVAL 90 DAY GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-12-31 00:00:00')),
o AS (SELECT customer_id,
        count(*) FILTER (WHERE order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 30 DAY) AS recent,
        count(*) FILTER (WHERE order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY
                           AND order_date <= TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 30 DAY) AS prior
      FROM (SELECT DISTINCT * FROM purchases WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= TIMESTAMP '2025-12-31 00:00:00') GROUP BY customer_id),
p AS (SELECT l.churned, coalesce(o.recent, 0) / (coalesce(o.prior, 0) / 5.0 + 0.1) AS ratio FROM l LEFT JOIN o USING (customer_id)),
e AS (SELECT list_sort(list_distinct(quantile_cont(ratio, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS edges FROM p),
bins AS (SELECT CASE WHEN len(edges) = 1 THEN 0 ELSE i - 1 END AS bin, edges[i] AS lower,
                CASE WHEN len(edges) = 1 THEN edges[1] ELSE edges[i + 1] END AS upper
         FROM e, range(1, greatest(len(edges), 2)) t(i)),
x AS (SELECT p.*, (SELECT count(*) FROM unnest(e.edges[2:len(e.edges) - 1]) u(edge) WHERE p.ratio > u.edge) AS bin FROM p, e)
SELECT CAST(b.bin AS INT) AS bin, b.lower, b.upper, CAST(count(*) AS BIGINT) AS customers, avg(x.churned) AS churn_rate
FROM x JOIN bins b USING (bin) GROUP BY b.bin, b.lower, b.upper
