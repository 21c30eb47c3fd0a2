SELECT row_number() OVER (ORDER BY type NULLS FIRST) AS id_payment_type, type AS payment_type
FROM raw_transactions
GROUP BY type
