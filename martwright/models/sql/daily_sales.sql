SELECT order_date, count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
       sum(price) AS gross_item_revenue, sum(freight_value) AS total_freight,
       sum(line_value) AS gross_merchandise_value,
       avg(avg_review_score) AS avg_review_score, avg(delivery_days) AS avg_delivery_days
FROM sales_lines
GROUP BY ALL
