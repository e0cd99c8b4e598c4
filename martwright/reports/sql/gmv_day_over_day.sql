SELECT today.order_date, today.gross_merchandise_value,
       yesterday.gross_merchandise_value AS previous_gmv,
       today.gross_merchandise_value - previous_gmv AS gmv_change,
       gmv_change / nullif(previous_gmv, 0) AS growth_rate,
       CASE sign(gmv_change) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END
           AS direction
FROM daily_sales today
LEFT JOIN daily_sales yesterday ON yesterday.order_date = today.order_date - 1
WHERE today.order_date IS NOT NULL
