WITH weekly AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, count(*) AS active_days,
           sum(total_orders)::BIGINT AS total_orders,
           sum(gross_merchandise_value) AS gross_merchandise_value
    FROM daily_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, earlier.total_orders AS previous_orders,
       earlier.gross_merchandise_value AS previous_gmv,
       (this.total_orders - previous_orders) / nullif(previous_orders, 0) AS orders_growth,
       (this.gross_merchandise_value - previous_gmv) / nullif(previous_gmv, 0) AS gmv_growth
FROM weekly this
LEFT JOIN weekly earlier ON earlier.week_start = this.week_start - 7
