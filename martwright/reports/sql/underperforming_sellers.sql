SELECT * EXCLUDE (total_freight_value),
       coalesce(round(avg_review_score, 9) < 3, false) AS low_score,
       coalesce(round(avg_delivery_days, 9) > 20, false) AS slow_delivery
FROM seller_performance
WHERE total_orders >= 5 AND (low_score OR slow_delivery)
