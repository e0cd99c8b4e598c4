SELECT customer_state, count(DISTINCT order_id) AS total_orders,
       sum(price + freight_value) AS gross_merchandise_value,
       avg(avg_review_score) AS avg_review_score, avg(delivery_days) AS avg_delivery_days
FROM order_enriched_after_feed
WHERE customer_state IS NOT NULL
GROUP BY ALL
