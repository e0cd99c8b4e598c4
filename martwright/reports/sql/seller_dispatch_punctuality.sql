WITH dispatches AS (
    SELECT seller_id,
           (epoch_us(min(order_delivered_carrier_date)) - epoch_us(max(shipping_limit_date)))
               / 3600e6 AS hours_late
    FROM stg_order_items
    JOIN stg_orders USING (order_id)
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id, order_id
)
SELECT seller_id, count(*) AS dispatched_orders, count(*) FILTER (hours_late > 0) AS late_orders,
       late_orders / dispatched_orders AS late_share,
       avg(hours_late) FILTER (hours_late > 0) AS avg_hours_late
FROM dispatches
WHERE hours_late IS NOT NULL
GROUP BY seller_id
