WITH due AS (
    SELECT order_id, sum(price + freight_value) AS amount FROM stg_order_items GROUP BY ALL
)
SELECT o.order_id, coalesce(due.amount, 0) AS amount_due,
       coalesce(paid.total_payment_value, 0) AS amount_paid,
       amount_paid - amount_due AS difference,
       CASE WHEN due.order_id IS NULL THEN 'no_items'
            WHEN paid.order_id IS NULL THEN 'no_payment'
            WHEN difference > 0 THEN 'overpaid'
            ELSE 'underpaid' END AS finding
FROM (SELECT DISTINCT order_id FROM stg_orders) o
LEFT JOIN due ON due.order_id = o.order_id
LEFT JOIN order_payment_totals paid ON paid.order_id = o.order_id
WHERE abs(difference) > 0.01
