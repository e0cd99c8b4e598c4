WITH timely AS (
    SELECT source_table, event_time, content, content ->> 'order_id' AS order_id
    FROM checked_messages
    WHERE reason IS NULL AND arrived_at BETWEEN event_time AND event_time + INTERVAL 7 DAYS
), placed AS (
    SELECT order_id, min(event_time) AS placed_at
    FROM timely
    WHERE source_table = 'raw_orders' AND (content ->> 'order_status') = 'created'
    GROUP BY ALL
)
SELECT placed.order_id, placed_at, min(event_time) AS first_paid_at,
       count(DISTINCT (content ->> 'payment_sequential')::BIGINT) AS payments,
       payments > 0 AS paid
FROM placed
LEFT JOIN timely
    ON timely.order_id = placed.order_id AND source_table = 'raw_order_payments'
       AND event_time BETWEEN placed_at AND placed_at + INTERVAL 24 HOURS
GROUP BY placed.order_id, placed_at
