SELECT DISTINCT order_id, order_status, estimated_date,
       (clock - estimated_date)::INTEGER AS days_overdue
FROM (
    SELECT *, order_estimated_delivery_date::DATE AS estimated_date,
           (SELECT max(event_time)::DATE FROM order_changes) AS clock
    FROM current_orders
)
WHERE order_id IS NOT NULL AND order_delivered_customer_date IS NULL AND estimated_date < clock
  AND (order_status IN ('delivered', 'canceled', 'unavailable')) IS NOT TRUE
