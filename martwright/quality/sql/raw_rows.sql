-- Every row of the nine raw tables, as JSON.
SELECT 'raw_orders' AS table_name, to_json(t) AS content FROM raw_orders t
UNION ALL SELECT 'raw_order_items', to_json(t) FROM raw_order_items t
UNION ALL SELECT 'raw_order_payments', to_json(t) FROM raw_order_payments t
UNION ALL SELECT 'raw_order_reviews', to_json(t) FROM raw_order_reviews t
UNION ALL SELECT 'raw_customers', to_json(t) FROM raw_customers t
UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products t
UNION ALL SELECT 'raw_sellers', to_json(t) FROM raw_sellers t
UNION ALL SELECT 'raw_category_translation', to_json(t) FROM raw_category_translation t
UNION ALL SELECT 'raw_geolocation', to_json(t) FROM raw_geolocation t
