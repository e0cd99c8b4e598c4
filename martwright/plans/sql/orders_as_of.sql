WITH known AS (SELECT * FROM order_changes WHERE event_time <= TIMESTAMP '2024-07-15')
SELECT * FROM stg_orders ANTI JOIN known USING (order_id)
UNION ALL
SELECT * EXCLUDE (event_time, arrived_at, message_id)
FROM known
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, message_id DESC) = 1
