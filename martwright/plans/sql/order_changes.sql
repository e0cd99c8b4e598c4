-- The usable order messages, typed.
SELECT unnest(json_transform(content, '{
           "order_id": "VARCHAR", "customer_id": "VARCHAR", "order_status": "VARCHAR",
           "order_purchase_timestamp": "TIMESTAMP", "order_approved_at": "TIMESTAMP",
           "order_delivered_carrier_date": "TIMESTAMP",
           "order_delivered_customer_date": "TIMESTAMP",
           "order_estimated_delivery_date": "TIMESTAMP"}')),
       event_time, arrived_at, message_id
FROM checked_messages
WHERE source_table = 'raw_orders' AND reason IS NULL
