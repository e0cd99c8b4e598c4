SELECT order_id, order_item_id, seller_id, customer_lat, customer_lng, seller_lat, seller_lng,
       distance_km
FROM located_order_lines
