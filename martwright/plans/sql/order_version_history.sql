WITH versions AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM stg_orders
    UNION ALL
    SELECT * EXCLUDE (arrived_at, message_id)
    FROM order_changes
    QUALIFY message_id = max(message_id) OVER (PARTITION BY order_id, event_time)
), spans AS (
    SELECT *,
           (SELECT min(later.valid_from) FROM versions later
            WHERE later.order_id = this.order_id
              AND (this.valid_from IS NULL OR later.valid_from > this.valid_from)) AS valid_to
    FROM versions this
)
SELECT *, valid_to IS NULL AS is_current FROM spans
