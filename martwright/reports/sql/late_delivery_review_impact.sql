WITH delays AS (
    SELECT *, order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
    FROM stg_orders
    LEFT JOIN order_review_scores USING (order_id)
)
SELECT CASE WHEN order_delivered_customer_date IS NULL THEN 'undelivered'
            WHEN delay IS NULL THEN 'no_estimate'
            WHEN delay <= 0 THEN 'on_time'
            WHEN delay <= 7 THEN 'late_1_7'
            ELSE 'late_8_plus' END AS outcome,
       count(*) AS total_orders, count(avg_review_score) AS reviewed_orders,
       avg(avg_review_score) AS avg_review_score,
       avg((avg_review_score <= 2)::INTEGER) AS low_score_share
FROM delays
GROUP BY ALL
