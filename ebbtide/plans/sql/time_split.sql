-- Train, calibration and test assignment of churn rows by cutoff.
WITH l0 AS (SELECT customer_id, CAST(CASE WHEN bool_or(order_date > TIMESTAMP '2024-09-30 00:00:00') THEN 0 ELSE 1 END AS INT) AS churned
  FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2024-09-30 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2024-09-30 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2024-09-30 00:00:00')),
l1 AS (SELECT customer_id, CAST(CASE WHEN bool_or(order_date > TIMESTAMP '2024-12-31 00:00:00') THEN 0 ELSE 1 END AS INT) AS churned
  FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2024-12-31 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2024-12-31 00:00:00')),
l2 AS (SELECT customer_id, CAST(CASE WHEN bool_or(order_date > TIMESTAMP '2025-03-31 00:00:00') THEN 0 ELSE 1 END AS INT) AS churned
  FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-03-31 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-03-31 00:00:00')),
l3 AS (SELECT customer_id, CAST(CASE WHEN bool_or(order_date > TIMESTAMP '2025-06-30 00:00:00') THEN 0 ELSE 1 END AS INT) AS churned
  FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-06-30 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-06-30 00:00:00')),
l4 AS (SELECT customer_id, CAST(CASE WHEN bool_or(order_date > TIMESTAMP '2025-09-30 00:00:00') THEN 0 ELSE 1 END AS INT) AS churned
  FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2025-09-30 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-09-30 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-09-30 00:00:00')),
l5 AS (SELECT customer_id, CAST(CASE WHEN bool_or(order_date > TIMESTAMP '2025-12-31 00:00:00') THEN 0 ELSE 1 END AS INT) AS churned
  FROM purchases WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM customers)
    AND order_date > TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 180 DAY AND order_date <= TIMESTAMP '2025-12-31 00:00:00' + INTERVAL 90 DAY
  GROUP BY customer_id HAVING bool_or(order_date <= TIMESTAMP '2025-12-31 00:00:00'))
SELECT customer_id, TIMESTAMP '2024-09-30 00:00:00' AS snapshot_cutoff, 'train' AS split, churned FROM l0
UNION ALL
SELECT customer_id, TIMESTAMP '2024-12-31 00:00:00' AS snapshot_cutoff, 'train' AS split, churned FROM l1
UNION ALL
SELECT customer_id, TIMESTAMP '2025-03-31 00:00:00' AS snapshot_cutoff, 'train' AS split, churned FROM l2
UNION ALL
SELECT customer_id, TIMESTAMP '2025-06-30 00:00:00' AS snapshot_cutoff, 'train' AS split, churned FROM l3
UNION ALL
SELECT customer_id, TIMESTAMP '2025-09-30 00:00:00' AS snapshot_cutoff, 'calibration' AS split, churned FROM l4
UNION ALL
SELECT customer_id, TIMESTAMP '2025-12-31 00:00:00' AS snapshot_cutoff, 'test' AS split, churned FROM l5
