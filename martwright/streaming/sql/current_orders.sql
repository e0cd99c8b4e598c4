SELECT *, NULL::TIMESTAMP AS updated_at FROM stg_orders ANTI JOIN order_changes USING (order_id)
UNION ALL
SELECT * EXCLUDE (arrived_at, message_id)
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, message_id DESC) = 1
