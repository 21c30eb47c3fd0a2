-- A row's key is the dense rank of its text among all staging rows.
-- uses: staging_transactions
SELECT * EXCLUDE (payment_type),
       dense_rank() OVER (ORDER BY payment_type NULLS FIRST) AS id_payment_type,
       dense_rank() OVER (ORDER BY name_sender NULLS FIRST) AS id_sender,
       dense_rank() OVER (ORDER BY name_recipient NULLS FIRST) AS id_recipient
FROM staging_transactions
QUALIFY payment_type IS NOT NULL AND name_sender IS NOT NULL AND name_recipient IS NOT NULL
