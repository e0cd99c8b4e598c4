WITH policies(table_name, warn_hours, error_hours) AS (
    VALUES ('raw_orders', 6, 24), ('raw_order_items', 6, 24), ('raw_order_payments', 6, 24),
           ('raw_customers', 6, 24), ('raw_order_reviews', 24, 72), ('raw_products', 168, 720),
           ('raw_sellers', 168, 720)
), news(table_name, time) AS (
    SELECT source_table, arrived_at FROM change_feed
    UNION ALL SELECT 'raw_orders', order_purchase_timestamp FROM stg_orders
    UNION ALL SELECT 'raw_order_reviews', review_answer_timestamp FROM stg_reviews
), checked AS (
    SELECT table_name, warn_hours * 3600e0 AS warn_after_seconds,
           error_hours * 3600e0 AS error_after_seconds,
           max(time) FILTER (time <= now) AS latest_at, now AS checked_at
    FROM (SELECT *, (SELECT max(event_time) FROM change_feed) AS now FROM policies)
    LEFT JOIN news USING (table_name)
    GROUP BY ALL
)
SELECT *, (epoch_us(checked_at) - epoch_us(latest_at)) // 1000000 AS age_seconds,
       CASE WHEN age_seconds <= warn_after_seconds THEN 'pass'
            WHEN age_seconds <= error_after_seconds THEN 'warn'
            ELSE 'error' END AS status
FROM checked
