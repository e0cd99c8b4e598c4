SELECT published.order_date, published.total_orders AS published_orders,
       coalesce(latest.total_orders, 0) - published_orders AS orders_change,
       published.gross_merchandise_value AS published_gmv,
       coalesce(latest.gross_merchandise_value, 0) - coalesce(published_gmv, 0) AS gmv_change
FROM daily_sales published
LEFT JOIN daily_sales_after_feed latest
    ON latest.order_date IS NOT DISTINCT FROM published.order_date
WHERE orders_change != 0 OR gmv_change != 0
