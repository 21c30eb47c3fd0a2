-- uses: staging_transactions
SELECT name_recipient,
       row_number() OVER (PARTITION BY name_recipient
                          ORDER BY date_transaction NULLS FIRST, payment_type, name_sender,
                                   is_fraud NULLS FIRST, is_flagged_fraud NULLS FIRST) AS entry_no,
       date_transaction, payment_type, name_sender, is_fraud, is_flagged_fraud
FROM staging_transactions
WHERE 'Fraud' IN (is_fraud, is_flagged_fraud)
  AND payment_type IS NOT NULL AND name_sender IS NOT NULL AND name_recipient IS NOT NULL
GROUP BY name_recipient, date_transaction, payment_type, name_sender, is_fraud, is_flagged_fraud
