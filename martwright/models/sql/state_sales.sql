SELECT customer_state, count(DISTINCT order_id) AS total_orders,
       sum(line_value) AS gross_merchandise_value,
       avg(avg_review_score) AS avg_review_score, avg(delivery_days) AS avg_delivery_days
FROM sales_lines
WHERE customer_state IS NOT NULL
GROUP BY ALL
