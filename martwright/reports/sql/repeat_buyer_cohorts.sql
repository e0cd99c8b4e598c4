WITH purchases AS (
    SELECT DISTINCT customer_unique_id AS person, order_id,
           date_trunc('month', order_purchase_timestamp)::DATE AS order_month
    FROM stg_orders
    JOIN stg_customers USING (customer_id)
    WHERE person IS NOT NULL AND order_id IS NOT NULL AND order_month IS NOT NULL
), persons AS (
    SELECT person, min(order_month) AS cohort_month,
           count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM purchases
    GROUP BY person
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
       cohort_size, count(DISTINCT person) AS buyers, count(*) AS total_orders,
       buyers / cohort_size AS retention
FROM purchases
JOIN persons USING (person)
GROUP BY cohort_month, months_since, cohort_size
