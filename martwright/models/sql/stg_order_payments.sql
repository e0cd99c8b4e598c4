SELECT * REPLACE (
    payment_sequential::DECIMAL(38, 0)::BIGINT AS payment_sequential,
    payment_installments::DECIMAL(38, 0)::BIGINT AS payment_installments,
    payment_value::DECIMAL(28, 9) AS payment_value)
FROM raw_order_payments
