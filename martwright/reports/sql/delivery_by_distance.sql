SELECT (floor(distance_km / 250) * 250)::BIGINT AS band_start_km, count(*) AS total_items,
       count(DISTINCT order_id) AS total_orders, sum(freight_value) AS total_freight,
       avg(distance_km) AS avg_distance_km, avg(delivery_days) AS avg_delivery_days,
       avg(avg_review_score) AS avg_review_score
FROM located_order_lines
GROUP BY ALL
