-- The staging tests, and the raw tables under them.
SELECT model, table_name, column_name, unnest(rules) AS rule
FROM (VALUES
    ('stg_orders', 'raw_orders', 'order_id', ['not_null', 'unique']),
    ('stg_orders', 'raw_orders', 'customer_id', ['not_null']),
    ('stg_order_items', 'raw_order_items', 'order_id', ['not_null']),
    ('stg_order_items', 'raw_order_items', 'product_id', ['not_null']),
    ('stg_order_payments', 'raw_order_payments', 'order_id', ['not_null']),
    ('stg_reviews', 'raw_order_reviews', 'review_id', ['not_null']),
    ('stg_customers', 'raw_customers', 'customer_id', ['not_null', 'unique']),
    ('stg_products', 'raw_products', 'product_id', ['not_null', 'unique']),
    ('stg_sellers', 'raw_sellers', 'seller_id', ['not_null', 'unique'])
) tests (model, table_name, column_name, rules)
