WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM daily_sales
), judged AS (
    SELECT order_date, coalesce(gross_merchandise_value, 0) AS gmv,
           avg(gmv) OVER earlier AS baseline_gmv
    FROM calendar
    LEFT JOIN daily_sales USING (order_date)
    WINDOW earlier AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 28
)
SELECT *, if(baseline_gmv > 0, gmv / baseline_gmv, NULL) AS ratio,
       CASE WHEN ratio >= 2 THEN 'peak' WHEN ratio <= 0.5 THEN 'drop' ELSE 'normal' END AS verdict
FROM judged
