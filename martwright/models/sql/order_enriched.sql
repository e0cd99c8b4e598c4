SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       order_delivered_customer_date, customer_state, customer_city, order_item_id, product_id,
       seller_id, price, freight_value, product_category_name, product_category_name_english,
       seller_state, seller_city, total_payment_value, avg_payment_installments,
       avg_review_score, delivery_days
FROM joined_order_lines
