WITH monthly AS (
    SELECT order_month, count(DISTINCT order_id) AS total_orders, sum(line_value) AS gmv,
           avg(avg_review_score) AS avg_review_score, avg(delivery_days) AS avg_delivery_days
    FROM sales_lines
    WHERE order_month IS NOT NULL
    GROUP BY ALL
)
SELECT this.order_month, this.total_orders, this.gmv AS gross_merchandise_value,
       this.avg_review_score, this.avg_delivery_days,
       (this.gmv - last_month.gmv) / nullif(last_month.gmv, 0) AS mom_growth,
       (this.gmv - last_year.gmv) / nullif(last_year.gmv, 0) AS yoy_growth
FROM monthly this
LEFT JOIN monthly last_month ON last_month.order_month = this.order_month - INTERVAL 1 MONTH
LEFT JOIN monthly last_year ON last_year.order_month = this.order_month - INTERVAL 1 YEAR
