WITH totals (layer, parent, row_count, item_revenue, merchandise_value) AS (
    SELECT 'stg_order_items', NULL, count(*), coalesce(sum(price), 0),
           coalesce(sum(price + freight_value), 0)
    FROM stg_order_items
    UNION ALL
    SELECT 'order_enriched', 'stg_order_items', count(*), coalesce(sum(price), 0),
           coalesce(sum(line_value), 0)
    FROM sales_lines
    UNION ALL
    SELECT 'daily_sales', 'order_enriched', count(*), coalesce(sum(gross_item_revenue), 0),
           coalesce(sum(gross_merchandise_value), 0)
    FROM daily_sales
    UNION ALL
    SELECT 'seller_performance', 'order_enriched', count(*), coalesce(sum(total_item_revenue), 0),
           NULL
    FROM seller_performance
    UNION ALL
    SELECT 'state_sales', 'order_enriched', count(*), NULL,
           coalesce(sum(gross_merchandise_value), 0)
    FROM state_sales
)
SELECT own.* EXCLUDE (parent), own.item_revenue - above.item_revenue AS revenue_gap,
       own.merchandise_value - above.merchandise_value AS merchandise_gap
FROM totals own
LEFT JOIN totals above ON above.layer = own.parent
