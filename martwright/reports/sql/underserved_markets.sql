WITH sales AS (
    SELECT nullif(upper(trim(customer_state)), '') AS market,
           count(DISTINCT order_id) AS total_orders, sum(line_value) AS gmv,
           avg(avg_review_score) AS avg_review_score, avg(delivery_days) AS avg_delivery_days,
           sum(delivery_days) AS total_days, count(delivery_days) AS deliveries
    FROM sales_lines
    GROUP BY ALL
), reach AS (
    SELECT upper(trim(customer_state)) AS market,
           count(DISTINCT coalesce(customer_unique_id, customer_id)) AS buyers,
           count(DISTINCT customer_zip_code_prefix) AS zip_areas
    FROM stg_customers
    GROUP BY ALL
), compared AS (
    SELECT *, sum(buyers) OVER () / nullif(sum(zip_areas) OVER (), 0) AS density,
           sum(gmv) OVER () / nullif(sum(buyers) OVER (), 0) AS national_spending,
           sum(total_days) OVER () / nullif(sum(deliveries) OVER (), 0) AS national_days
    FROM sales
    JOIN reach USING (market)
), indexed AS (
    SELECT market AS customer_state, total_orders, gmv AS gross_merchandise_value,
           avg_review_score, avg_delivery_days, buyers, zip_areas,
           buyers / nullif(zip_areas * density, 0) AS penetration_index,
           (coalesce(gmv, 0) / national_spending + 30) / (buyers + 30) AS spending_index,
           avg_delivery_days / nullif(national_days, 0) AS delivery_index,
           greatest(density * zip_areas - buyers, 0) * spending_index * national_spending
               AS untapped_gmv
    FROM compared
)
SELECT row_number() OVER (ORDER BY round(untapped_gmv, 2) DESC, customer_state) AS position, *,
       coalesce(round(untapped_gmv, 2) > 0
                AND round(untapped_gmv, 2) >= round(avg(round(untapped_gmv, 2)) OVER (), 2), false)
           AS underserved,
       CASE WHEN NOT underserved THEN 'hold'
            WHEN delivery_index > 1.5 THEN 'fix_delivery_first'
            ELSE 'market' END AS action
FROM indexed
