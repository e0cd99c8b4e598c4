WITH stages AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
           unnest(['approval', 'handling', 'transit']) AS stage,
           epoch_us(unnest([
               order_approved_at - order_purchase_timestamp,
               order_delivered_carrier_date - order_approved_at,
               order_delivered_customer_date - order_delivered_carrier_date
           ])) / 3.6e9 AS length
    FROM stg_orders
)
SELECT order_month, stage, count(*) AS measured, avg(length) AS avg_hours,
       quantile_cont(length, 0.5) AS median_hours, quantile_cont(length, 0.9) AS p90_hours
FROM stages
WHERE order_month IS NOT NULL AND length >= 0
GROUP BY ALL
