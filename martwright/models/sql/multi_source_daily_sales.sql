WITH wholesale_items AS (
    SELECT l_orderkey,
           if(isfinite(l_extendedprice), l_extendedprice::VARCHAR, NULL)::DECIMAL(22, 2) AS price,
           price * if(isfinite(l_tax), l_tax::VARCHAR, NULL)::DECIMAL(16, 2) AS freight
    FROM lineitem
)
SELECT 'marketplace' AS source_system, * EXCLUDE (avg_review_score, avg_delivery_days)
FROM daily_sales
UNION ALL
SELECT 'wholesale', o_orderdate::DATE, count(DISTINCT o_orderkey), count(*),
       sum(price)::DECIMAL(38, 9), sum(freight)::DECIMAL(38, 9),
       sum(price + freight)::DECIMAL(38, 9)
FROM orders
LEFT JOIN wholesale_items ON l_orderkey = o_orderkey
GROUP BY ALL
