-- Share of purchases rows per status value as written (null its own group).
SELECT status, CAST(count(*) AS BIGINT) AS orders, count(*) * 100.0 / (SELECT count(*) FROM purchases) AS pct
FROM purchases GROUP BY status
