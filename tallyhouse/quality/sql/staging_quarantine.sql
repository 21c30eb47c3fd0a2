-- uses: staging_transactions
WITH checked AS (
    SELECT *, [
        if(count(id_transaction) OVER (PARTITION BY id_transaction) > 1, 'unique:id_transaction', NULL),
        if(id_transaction IS NULL, 'not_null:id_transaction', NULL),
        if(step IS NULL, 'not_null:step', NULL),
        if(date_transaction IS NULL, 'not_null:date_transaction', NULL),
        if(payment_type IS NULL, 'not_null:payment_type', NULL),
        if(name_sender IS NULL, 'not_null:name_sender', NULL),
        if(old_balance_sender IS NULL, 'not_null:old_balance_sender', NULL),
        if(new_balance_sender IS NULL, 'not_null:new_balance_sender', NULL),
        if(name_recipient IS NULL, 'not_null:name_recipient', NULL),
        if(old_balance_recipient IS NULL, 'not_null:old_balance_recipient', NULL),
        if(new_balance_recipient IS NULL, 'not_null:new_balance_recipient', NULL),
        if(is_fraud IS NULL, 'not_null:is_fraud', NULL),
        if(is_flagged_fraud IS NULL, 'not_null:is_flagged_fraud', NULL),
        if(payment_type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER'),
           'accepted_values:payment_type', NULL)
    ] AS checks
    FROM staging_transactions
)
SELECT * EXCLUDE (checks), list_sort([name FOR name IN checks IF name IS NOT NULL]) AS failed_tests
FROM checked
WHERE len(failed_tests) > 0
