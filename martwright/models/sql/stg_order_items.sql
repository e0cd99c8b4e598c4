SELECT * REPLACE (
    order_item_id::DECIMAL(38, 0)::BIGINT AS order_item_id,
    shipping_limit_date::TIMESTAMP AS shipping_limit_date,
    price::DECIMAL(28, 9) AS price,
    freight_value::DECIMAL(28, 9) AS freight_value)
FROM raw_order_items
