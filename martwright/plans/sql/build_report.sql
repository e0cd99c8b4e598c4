WITH counted AS (
    SELECT *, count(*) AS copies FROM raw_cells GROUP BY ALL
), staging_tests AS (
    SELECT rule || ':' || model || '.' || column_name AS node,
           if(rule = 'unique', count(value) FILTER (copies > 1),
              coalesce(sum(copies) FILTER (value IS NULL), 0))::BIGINT AS n
    FROM declared_tests
    LEFT JOIN counted USING (table_name, column_name)
    GROUP BY rule, model, column_name
), early_nodes (node, n) AS (
    SELECT * FROM staging_tests
    UNION ALL SELECT 'stg_orders', count(*) FROM stg_orders
    UNION ALL SELECT 'stg_order_items', count(*) FROM stg_order_items
    UNION ALL SELECT 'stg_order_payments', count(*) FROM stg_order_payments
    UNION ALL SELECT 'stg_reviews', count(*) FROM stg_reviews
    UNION ALL SELECT 'stg_customers', count(*) FROM stg_customers
    UNION ALL SELECT 'stg_products', count(*) FROM stg_products
    UNION ALL SELECT 'stg_sellers', count(*) FROM stg_sellers
    UNION ALL SELECT 'stg_category_translation', count(*) FROM stg_category_translation
), late_nodes (node, n) AS (
    SELECT 'order_enriched', count(*) FROM order_enriched
    UNION ALL SELECT 'daily_sales', count(*) FROM daily_sales
    UNION ALL SELECT 'seller_performance', count(*) FROM seller_performance
    UNION ALL SELECT 'state_sales', count(*) FROM state_sales
    UNION ALL SELECT 'not_null:daily_sales.order_date', count(*) - count(order_date)
              FROM daily_sales
    UNION ALL SELECT 'not_null:seller_performance.seller_id', count(*) - count(seller_id)
              FROM seller_performance
    UNION ALL SELECT 'not_null:state_sales.customer_state', count(*) - count(customer_state)
              FROM state_sales
), nodes AS (
    SELECT *, false AS skipped FROM early_nodes
    UNION ALL
    SELECT *, (SELECT max(n) > 0 FROM staging_tests) FROM late_nodes
)
SELECT node,
       CASE WHEN skipped THEN 'skipped' WHEN NOT contains(node, ':') THEN 'built'
            WHEN n = 0 THEN 'pass' ELSE 'fail' END AS status,
       if(skipped, NULL, n) AS n
FROM nodes
