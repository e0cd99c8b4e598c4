-- The enriched table, built in full from the raw tables with the whole feed merged in.
WITH typed AS (
    SELECT table_name, unnest(json_transform(content, '{
        "order_id": "VARCHAR", "customer_id": "VARCHAR", "order_status": "VARCHAR",
        "order_purchase_timestamp": "TIMESTAMP", "order_delivered_customer_date": "TIMESTAMP",
        "customer_state": "VARCHAR", "customer_city": "VARCHAR", "order_item_id": "BIGINT",
        "product_id": "VARCHAR", "seller_id": "VARCHAR", "price": "DECIMAL(28, 9)",
        "freight_value": "DECIMAL(28, 9)", "product_category_name": "VARCHAR",
        "seller_state": "VARCHAR", "seller_city": "VARCHAR", "payment_value": "DECIMAL(28, 9)",
        "payment_installments": "BIGINT", "review_score": "BIGINT"}'))
    FROM merged_rows
), per_order AS (
    SELECT order_id, sum(payment_value) AS total_payment_value,
           avg(payment_installments) AS avg_payment_installments,
           avg(review_score) AS avg_review_score
    FROM typed
    GROUP BY ALL
)
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       o.order_delivered_customer_date, c.customer_state, c.customer_city, i.order_item_id,
       i.product_id, i.seller_id, i.price, i.freight_value, p.product_category_name,
       t.product_category_name_english, s.seller_state, s.seller_city, total_payment_value,
       avg_payment_installments, avg_review_score,
       date_sub('day', o.order_purchase_timestamp, o.order_delivered_customer_date) AS delivery_days
FROM (FROM typed WHERE table_name = 'raw_orders') o
LEFT JOIN (FROM typed WHERE table_name = 'raw_order_items') i ON i.order_id = o.order_id
LEFT JOIN (FROM typed WHERE table_name = 'raw_customers') c ON c.customer_id = o.customer_id
LEFT JOIN (FROM typed WHERE table_name = 'raw_products') p ON p.product_id = i.product_id
LEFT JOIN (FROM typed WHERE table_name = 'raw_sellers') s ON s.seller_id = i.seller_id
LEFT JOIN raw_category_translation t ON t.product_category_name = p.product_category_name
LEFT JOIN per_order ON per_order.order_id = o.order_id
