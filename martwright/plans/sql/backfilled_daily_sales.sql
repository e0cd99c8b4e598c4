SELECT *, false AS backfilled
FROM daily_sales
WHERE (order_date BETWEEN DATE '2023-05-01' AND DATE '2023-12-31') IS NOT TRUE
UNION ALL
SELECT *, true
FROM daily_sales_after_feed
WHERE order_date BETWEEN DATE '2023-05-01' AND DATE '2023-12-31'
