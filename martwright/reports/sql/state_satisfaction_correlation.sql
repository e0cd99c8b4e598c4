SELECT 'gross_merchandise_value' AS measure,
       count(avg_review_score + gross_merchandise_value) AS states,
       nullif(corr(avg_review_score, gross_merchandise_value), 'NaN') AS correlation,
       nullif(regr_slope(avg_review_score, gross_merchandise_value), 'NaN') AS slope
FROM state_sales
UNION ALL
SELECT 'avg_delivery_days', count(avg_review_score + avg_delivery_days),
       nullif(corr(avg_review_score, avg_delivery_days), 'NaN'),
       nullif(regr_slope(avg_review_score, avg_delivery_days), 'NaN')
FROM state_sales
