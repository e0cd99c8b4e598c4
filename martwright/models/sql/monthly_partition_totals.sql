SELECT order_month, count(*) AS line_count, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT seller_id) AS sellers, sum(line_value) AS gross_merchandise_value
FROM sales_lines
GROUP BY ALL
