SELECT sum(gross_merchandise_value) AS total_gmv,
       coalesce(sum(total_orders), 0)::BIGINT AS total_orders,
       coalesce(sum(total_items), 0)::BIGINT AS total_items,
       min(order_date) AS first_date, max(order_date) AS last_date,
       total_gmv / nullif(sum(total_orders), 0) AS avg_order_value
FROM daily_sales
