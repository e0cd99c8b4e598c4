SELECT grouping(order_month, customer_state, product_category_name_english)::INTEGER AS rolled_up,
       order_month, customer_state, product_category_name_english AS category,
       count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
       sum(line_value) AS gross_merchandise_value,
       avg(avg_review_score) AS avg_review_score, avg(delivery_days) AS avg_delivery_days
FROM sales_lines
GROUP BY CUBE (order_month, customer_state, product_category_name_english)
HAVING count(*) > 0
