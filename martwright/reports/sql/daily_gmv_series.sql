SELECT order_date, row_number() OVER (ORDER BY order_date) AS position,
       gross_merchandise_value, avg_review_score
FROM daily_sales
WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'
