-- The usable message that wins, per table and key.
SELECT source_table AS table_name, content, event_time, message_id,
       CASE source_table
           WHEN 'raw_customers' THEN content ->> 'customer_id'
           WHEN 'raw_products' THEN content ->> 'product_id'
           WHEN 'raw_sellers' THEN content ->> 'seller_id'
           ELSE content ->> 'order_id' END AS first_key,
       CASE source_table
           WHEN 'raw_order_items' THEN TRY_CAST(content ->> 'order_item_id' AS BIGINT)::VARCHAR
           WHEN 'raw_order_payments'
               THEN TRY_CAST(content ->> 'payment_sequential' AS BIGINT)::VARCHAR
           WHEN 'raw_order_reviews' THEN content ->> 'review_id'
           ELSE '' END AS second_key
FROM checked_messages
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY source_table, first_key, second_key ORDER BY event_time DESC, message_id DESC) = 1
