SELECT order_id, customer_id, order_status,
       order_purchase_timestamp::TIMESTAMP AS order_purchase_timestamp,
       order_approved_at::TIMESTAMP AS order_approved_at,
       COLUMNS('^order_.*_date$')::TIMESTAMP
FROM raw_orders
