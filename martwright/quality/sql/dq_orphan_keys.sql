WITH links (child_table, key_column, parent_table) AS (
    VALUES ('raw_order_items', 'order_id', 'raw_orders'),
           ('raw_order_payments', 'order_id', 'raw_orders'),
           ('raw_order_reviews', 'order_id', 'raw_orders'),
           ('raw_orders', 'customer_id', 'raw_customers'),
           ('raw_order_items', 'product_id', 'raw_products'),
           ('raw_order_items', 'seller_id', 'raw_sellers'),
           ('raw_products', 'product_category_name', 'raw_category_translation')
)
SELECT links.*, count(child.table_name) AS rows_checked,
       rows_checked - count(child.value) AS null_keys,
       count(child.value) FILTER (parent.value IS NULL) AS orphan_rows,
       count(DISTINCT child.value) FILTER (parent.value IS NULL) AS orphan_keys
FROM links
LEFT JOIN raw_cells child ON child.table_name = child_table AND child.column_name = key_column
LEFT JOIN (SELECT DISTINCT * FROM raw_cells) parent
    ON parent.table_name = parent_table AND parent.column_name = key_column
       AND parent.value = child.value
GROUP BY child_table, key_column, parent_table
