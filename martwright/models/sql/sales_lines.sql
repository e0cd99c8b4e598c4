-- The enriched table with the derived columns that marts and reports share.
SELECT *,
       order_purchase_timestamp::DATE AS order_date,
       date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
       price + freight_value AS line_value
FROM order_enriched
