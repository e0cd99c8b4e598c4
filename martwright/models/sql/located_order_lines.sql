SELECT line.*, c.lat AS customer_lat, c.lng AS customer_lng, s.lat AS seller_lat,
       s.lng AS seller_lng,
       2 * 6371 * asin(sqrt(
           sin(radians(s.lat - c.lat) / 2) ** 2
           + cos(radians(c.lat)) * cos(radians(s.lat)) * sin(radians(s.lng - c.lng) / 2) ** 2
       )) AS distance_km
FROM joined_order_lines line
LEFT JOIN zip_locations c ON c.prefix = line.customer_zip_code_prefix
LEFT JOIN zip_locations s ON s.prefix = line.seller_zip_code_prefix
