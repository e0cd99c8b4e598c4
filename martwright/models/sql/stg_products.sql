SELECT product_id, product_category_name,
       product_name_lenght::DECIMAL(38, 0)::BIGINT AS product_name_length,
       product_description_lenght::DECIMAL(38, 0)::BIGINT AS product_description_length,
       COLUMNS('_(qty|g|cm)$')::DECIMAL(38, 0)::BIGINT
FROM raw_products
