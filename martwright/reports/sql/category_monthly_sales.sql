WITH sales AS (
    SELECT order_month,
           coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
           count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
           coalesce(sum(price), 0) AS item_revenue, avg(avg_review_score) AS avg_review_score
    FROM sales_lines
    WHERE product_id IS NOT NULL AND order_month IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY order_month ORDER BY item_revenue DESC) AS revenue_rank,
       item_revenue / nullif(sum(item_revenue) OVER (PARTITION BY order_month), 0) AS revenue_share
FROM sales
