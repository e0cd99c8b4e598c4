SELECT customer_state, row_number() OVER (ORDER BY total_orders DESC, customer_state) AS position,
       total_orders, total_orders / nullif(sum(total_orders) OVER (), 0) AS order_share,
       gross_merchandise_value, avg_delivery_days
FROM state_sales
