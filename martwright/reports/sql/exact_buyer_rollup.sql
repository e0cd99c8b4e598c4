-- The true counts that the sketches estimate.
SELECT ['state_month', 'state', 'month', 'all'][1 + grouping(customer_state, order_month)] AS level,
       customer_state, order_month, count(DISTINCT customer_unique_id) AS buyers
FROM (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS order_month
    FROM stg_orders
    JOIN stg_customers USING (customer_id)
)
WHERE order_month IS NOT NULL AND customer_state IS NOT NULL AND customer_unique_id IS NOT NULL
GROUP BY CUBE (customer_state, order_month)
HAVING count(*) > 0
