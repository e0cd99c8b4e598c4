-- Every column of every source, per order line.
SELECT *,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
           // 86400000000 AS delivery_days
FROM stg_orders
LEFT JOIN stg_customers USING (customer_id)
LEFT JOIN order_payment_totals USING (order_id)
LEFT JOIN order_review_scores USING (order_id)
LEFT JOIN (
    SELECT *
    FROM stg_order_items
    LEFT JOIN stg_products USING (product_id)
    LEFT JOIN stg_category_translation USING (product_category_name)
    LEFT JOIN stg_sellers USING (seller_id)
) USING (order_id)
