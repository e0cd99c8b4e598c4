SELECT order_date, gross_item_revenue, total_freight,
       total_freight / nullif(gross_item_revenue, 0) AS freight_ratio,
       sum(total_freight) OVER span / nullif(sum(gross_item_revenue) OVER span, 0)
           AS freight_ratio_28d
FROM daily_sales
WHERE order_date IS NOT NULL
WINDOW span AS (ORDER BY order_date RANGE INTERVAL 27 DAYS PRECEDING)
