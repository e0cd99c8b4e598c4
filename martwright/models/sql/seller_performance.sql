SELECT seller_id, seller_state, count(DISTINCT order_id) AS total_orders,
       sum(price) AS total_item_revenue, sum(freight_value) AS total_freight_value,
       avg(avg_review_score) AS avg_review_score, avg(delivery_days) AS avg_delivery_days
FROM sales_lines
WHERE seller_id IS NOT NULL
GROUP BY ALL
