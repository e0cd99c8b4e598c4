SELECT seller_state, customer_state, count(DISTINCT order_id) AS total_orders,
       count(*) AS total_items, sum(freight_value) AS total_freight,
       avg(delivery_days) AS avg_delivery_days, avg(avg_review_score) AS avg_review_score,
       count(*) FILTER (delivery_days > 20) / nullif(count(delivery_days), 0) AS slow_share
FROM order_enriched
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY ALL
