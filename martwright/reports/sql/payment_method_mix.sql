WITH order_months AS (
    SELECT order_id, date_trunc('month', min(order_purchase_timestamp))::DATE AS order_month
    FROM stg_orders
    GROUP BY ALL
), mix AS (
    SELECT order_month, payment_type, count(*) AS payments,
           count(DISTINCT order_id) AS total_orders,
           coalesce(sum(payment_value), 0) AS total_value,
           avg(payment_installments) AS avg_installments
    FROM stg_order_payments
    JOIN order_months USING (order_id)
    WHERE order_month IS NOT NULL
    GROUP BY ALL
)
SELECT *, total_value / nullif(sum(total_value) OVER (PARTITION BY order_month), 0) AS value_share
FROM mix
