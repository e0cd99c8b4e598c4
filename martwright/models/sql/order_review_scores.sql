SELECT order_id, avg(review_score) AS avg_review_score FROM stg_reviews GROUP BY ALL
