-- Errors and Spearman correlation of stored value predictions of 2025-12-31.
WITH l AS (SELECT customer_id, sum(CASE WHEN order_date > TIMESTAMP '2025-12-31 00:00:00' THEN coalesce(amount, 0) ELSE 0 END) AS future_clv FROM (SELECT DISTINCT * FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers) AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-12-31 00:00:00' + INTERVAL 180 DAY) GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-12-31 00:00:00')),
r AS (SELECT p.customer_id, p.predicted_clv AS yh, l.future_clv AS y FROM predictions p JOIN l USING (customer_id)
      WHERE p.prediction_date = DATE '2025-12-31'),
rk AS (SELECT *, rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry,
              rank() OVER (ORDER BY yh) + (count(*) OVER (PARTITION BY yh) - 1) / 2.0 AS ryh FROM r)
SELECT CAST(count(*) AS BIGINT) AS n, avg(abs(y - yh)) AS mae, sqrt(avg((y - yh) * (y - yh))) AS rmse,
  quantile_cont(abs(y - yh), 0.5) AS median_ae, avg(y) AS mean_actual, avg(yh) AS mean_predicted,
  CASE WHEN stddev_pop(ry) > 0 AND stddev_pop(ryh) > 0 THEN covar_pop(ry, ryh) / (stddev_pop(ry) * stddev_pop(ryh)) END AS spearman
FROM rk
