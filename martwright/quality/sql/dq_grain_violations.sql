WITH keyed AS (
    SELECT 'stg_order_items' AS model, order_id AS key_text, order_item_id AS key_number,
           to_json(t)::VARCHAR AS content
    FROM stg_order_items t WHERE order_item_id IS NOT NULL
    UNION ALL
    SELECT 'stg_order_payments', order_id, payment_sequential, to_json(t)::VARCHAR
    FROM stg_order_payments t WHERE payment_sequential IS NOT NULL
    UNION ALL
    SELECT 'stg_reviews', review_id, NULL, to_json(t)::VARCHAR FROM stg_reviews t
    UNION ALL
    SELECT 'stg_category_translation', product_category_name, NULL, to_json(t)::VARCHAR
    FROM stg_category_translation t
)
SELECT model, key_text, key_number, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
