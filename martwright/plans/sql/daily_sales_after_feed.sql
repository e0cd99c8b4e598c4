SELECT order_purchase_timestamp::DATE AS order_date, count(DISTINCT order_id) AS total_orders,
       count(*) AS total_items, sum(price) AS gross_item_revenue,
       sum(freight_value) AS total_freight, sum(price + freight_value) AS gross_merchandise_value,
       avg(avg_review_score) AS avg_review_score, avg(delivery_days) AS avg_delivery_days
FROM order_enriched_after_feed
GROUP BY ALL
