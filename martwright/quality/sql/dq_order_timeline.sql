WITH gaps AS (
    SELECT order_id,
           unnest(['approved_before_purchase', 'shipped_before_approval',
                   'delivered_before_shipping', 'delivered_before_purchase']) AS rule,
           epoch_us(unnest([
               order_purchase_timestamp - order_approved_at,
               order_approved_at - order_delivered_carrier_date,
               order_delivered_carrier_date - order_delivered_customer_date,
               order_purchase_timestamp - order_delivered_customer_date
           ])) AS micros
    FROM stg_orders
)
SELECT order_id, rule, micros // 1000000 AS gap_seconds FROM gaps WHERE micros > 0
UNION ALL
SELECT order_id, 'delivered_without_date', NULL
FROM stg_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
