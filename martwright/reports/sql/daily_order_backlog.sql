WITH spans AS (
    SELECT order_purchase_timestamp::DATE AS placed,
           if(order_delivered_customer_date IS NULL, NULL,
              greatest(order_delivered_customer_date::DATE, placed)) AS delivered,
           order_estimated_delivery_date::DATE AS estimate,
           delivered IS NULL AND (order_status IN ('delivered', 'canceled', 'unavailable')) IS TRUE
               AS untraced
    FROM stg_orders
    WHERE placed IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(placed), max(coalesce(delivered, placed)), INTERVAL 1 DAY))
               ::DATE AS day
    FROM spans
), states AS (
    SELECT *, NOT untraced AND (delivered IS NULL OR delivered > day) AS is_open
    FROM calendar
    JOIN spans ON placed <= day
)
SELECT day, count(*) FILTER (placed = day) AS placed_orders,
       count(*) FILTER (placed = day AND untraced) AS untraced_orders,
       count(*) FILTER (delivered = day) AS delivered_orders,
       count(*) FILTER (is_open) AS open_orders,
       count(*) FILTER (is_open AND estimate < day) AS overdue_orders
FROM states
GROUP BY day
