SELECT seller_state, count(*) AS sellers, sum(total_item_revenue) AS total_item_revenue,
       avg(avg_review_score) AS mean_seller_score,
       avg(avg_delivery_days) AS mean_seller_delivery_days,
       count(*) FILTER (total_orders >= 5) AS established_sellers,
       count(*) FILTER (total_orders >= 5 AND round(avg_review_score, 9) >= 4) AS strong_sellers,
       count(*) FILTER (total_orders >= 5 AND round(avg_review_score, 9) < 3) AS weak_sellers
FROM seller_performance
GROUP BY ALL
