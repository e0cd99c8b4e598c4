SELECT order_id, sum(payment_value) AS total_payment_value,
       avg(payment_installments) AS avg_payment_installments
FROM stg_order_payments
GROUP BY ALL
