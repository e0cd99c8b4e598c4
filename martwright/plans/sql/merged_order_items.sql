SELECT unnest(json_transform(content, '{
           "order_id": "VARCHAR", "order_item_id": "BIGINT", "product_id": "VARCHAR",
           "seller_id": "VARCHAR", "shipping_limit_date": "TIMESTAMP",
           "price": "DECIMAL(28, 9)", "freight_value": "DECIMAL(28, 9)"}')),
       message_id
FROM merged_rows
WHERE table_name = 'raw_order_items'
