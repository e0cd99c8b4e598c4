SELECT table_name, content,
       CASE table_name
           WHEN 'raw_customers' THEN content ->> 'customer_id'
           WHEN 'raw_products' THEN content ->> 'product_id'
           WHEN 'raw_sellers' THEN content ->> 'seller_id'
           ELSE content ->> 'order_id' END AS first_key,
       CASE table_name
           WHEN 'raw_order_items' THEN (content ->> 'order_item_id')::BIGINT::VARCHAR
           WHEN 'raw_order_payments' THEN (content ->> 'payment_sequential')::BIGINT::VARCHAR
           WHEN 'raw_order_reviews' THEN content ->> 'review_id'
           ELSE '' END AS second_key
FROM raw_rows
