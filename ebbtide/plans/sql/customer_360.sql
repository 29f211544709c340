-- Profile, newest score, segment and RFM at the newest prediction date for every customer.
WITH s AS (SELECT CAST(coalesce(max(prediction_date), DATE '2025-12-31') AS TIMESTAMP) AS t FROM predictions),
p AS (SELECT * FROM predictions WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)),
c AS (SELECT customer_id, min(signup_date) AS signup_date, min(country) AS country,
             min(acquisition_channel) AS acquisition_channel, min(plan) AS plan FROM customers GROUP BY customer_id),
q AS (SELECT DISTINCT * FROM purchases WHERE status = 'completed' AND customer_id IS NOT NULL
        AND order_date IS NOT NULL AND order_date <= (SELECT t FROM s)),
r AS (SELECT customer_id, CAST(floor((epoch_us((SELECT t FROM s)) - epoch_us(max(order_date))) / 86400000000.0) AS BIGINT) AS recency_days, count(*) AS frequency,
             sum(coalesce(amount, 0)) AS monetary FROM q GROUP BY customer_id)
SELECT c.customer_id, c.signup_date, c.country, c.acquisition_channel, c.plan, p.churn_probability, p.predicted_clv,
       p.prediction_date, g.segment, r.recency_days, CAST(coalesce(r.frequency, 0) AS BIGINT) AS frequency,
       CAST(coalesce(r.monetary, 0) AS DOUBLE) AS monetary
FROM c LEFT JOIN p USING (customer_id) LEFT JOIN customer_segments g USING (customer_id) LEFT JOIN r USING (customer_id)
