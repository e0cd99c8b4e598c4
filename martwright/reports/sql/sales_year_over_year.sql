WITH days AS (
    SELECT year(order_date)::INTEGER AS y, strftime(order_date, '%m-%d') AS d, total_orders,
           gross_merchandise_value AS gmv, min((y, d)) OVER () AS opens, max((y, d)) OVER () AS ends
    FROM daily_sales
    WHERE order_date IS NOT NULL
), yearly AS (
    SELECT y AS order_year, count(*) AS active_days, sum(total_orders)::BIGINT AS total_orders,
           sum(gmv) AS gross_merchandise_value,
           bool_and(opens <= (y, '01-01') AND ends >= (y, '12-31')) AS is_complete
    FROM days
    GROUP BY y
), compared AS (
    SELECT y AS order_year, sum(total_orders)::BIGINT AS compared_orders, sum(gmv) AS compared_gmv
    FROM days
    WHERE (y - 1, d) >= opens
    GROUP BY y
), previous AS (
    SELECT y + 1 AS order_year, sum(total_orders)::BIGINT AS previous_orders,
           sum(gmv) AS previous_gmv
    FROM days
    WHERE (y + 1, d) <= ends
    GROUP BY y
)
SELECT * EXCLUDE (is_complete),
       (compared_orders - previous_orders) / nullif(previous_orders, 0) AS orders_growth,
       (compared_gmv - previous_gmv) / nullif(previous_gmv, 0) AS gmv_growth, is_complete
FROM yearly
LEFT JOIN compared USING (order_year)
LEFT JOIN previous USING (order_year)
