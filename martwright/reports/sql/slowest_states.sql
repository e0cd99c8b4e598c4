WITH compared AS (
    SELECT *,
           (SELECT avg(delivery_days) FROM order_enriched WHERE customer_state IS NOT NULL)
               AS national_delivery_days
    FROM state_sales
    WHERE avg_delivery_days IS NOT NULL
)
SELECT customer_state,
       row_number() OVER (ORDER BY round(avg_delivery_days, 9) DESC, customer_state) AS position,
       total_orders, avg_delivery_days, national_delivery_days,
       avg_delivery_days / nullif(national_delivery_days, 0) AS delivery_index, avg_review_score
FROM compared
