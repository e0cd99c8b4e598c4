SELECT seller_id, seller_state, row_number() OVER ranking AS position, revenue,
       sum(revenue) OVER ranking AS cumulative_revenue,
       revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       cumulative_revenue / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (SELECT *, coalesce(total_item_revenue, 0) AS revenue FROM seller_performance)
WINDOW ranking AS (ORDER BY revenue DESC, seller_id, seller_state NULLS LAST)
