SELECT * REPLACE (
    review_score::DECIMAL(38, 0)::BIGINT AS review_score,
    review_creation_date::TIMESTAMP AS review_creation_date,
    review_answer_timestamp::TIMESTAMP AS review_answer_timestamp)
FROM raw_order_reviews
