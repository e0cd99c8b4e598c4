SELECT order_date, avg_review_score, avg_delivery_days,
       coalesce(
           avg_review_score < avg(avg_review_score) OVER () - stddev(avg_review_score) OVER ()
           AND avg_delivery_days
               > avg(avg_delivery_days) OVER () + stddev(avg_delivery_days) OVER (),
           false) AS delivery_issue,
       nullif(corr(avg_review_score, avg_delivery_days) OVER (), 'NaN') AS delivery_correlation,
       nullif(corr(avg_review_score, total_orders) OVER (), 'NaN') AS volume_correlation
FROM daily_sales
WHERE order_date IS NOT NULL AND avg_review_score + avg_delivery_days IS NOT NULL
