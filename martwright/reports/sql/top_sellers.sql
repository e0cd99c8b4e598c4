SELECT ranking,
       row_number() OVER (
           PARTITION BY ranking
           ORDER BY if(ranking = 'orders', total_orders, total_item_revenue) DESC NULLS LAST,
                    seller_id, seller_state NULLS LAST) AS position,
       seller_id, seller_state, total_orders, total_item_revenue, avg_review_score
FROM (SELECT *, unnest(['orders', 'revenue']) AS ranking FROM seller_performance)
WHERE round(avg_review_score, 9) >= 4
QUALIFY position <= 100
