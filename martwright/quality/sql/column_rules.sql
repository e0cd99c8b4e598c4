-- The key columns and the converted columns of the tables in the feed, in table order.
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place,
       place <= key_length AS is_key,
       CASE WHEN regexp_matches(column_name, '_(timestamp|at|date)$') THEN 'timestamp'
            WHEN regexp_matches(column_name, '^price$|_value$') THEN 'decimal'
            WHEN column_name = 'order_item_id' OR NOT ends_with(column_name, '_id') THEN 'bigint'
       END AS target_type
FROM (VALUES
    ('raw_orders', 1, ['order_id', 'order_purchase_timestamp', 'order_approved_at',
        'order_delivered_carrier_date', 'order_delivered_customer_date',
        'order_estimated_delivery_date']),
    ('raw_order_items', 2,
        ['order_id', 'order_item_id', 'shipping_limit_date', 'price', 'freight_value']),
    ('raw_order_payments', 2,
        ['order_id', 'payment_sequential', 'payment_installments', 'payment_value']),
    ('raw_order_reviews', 2, ['review_id', 'order_id', 'review_score', 'review_creation_date',
        'review_answer_timestamp']),
    ('raw_customers', 1, ['customer_id']),
    ('raw_products', 1, ['product_id', 'product_name_lenght', 'product_description_lenght',
        'product_photos_qty', 'product_weight_g', 'product_length_cm', 'product_height_cm',
        'product_width_cm']),
    ('raw_sellers', 1, ['seller_id'])
) declared (table_name, key_length, names)
