WITH findings (column_name, bad_value) AS (
    SELECT 'payment_type', type FROM raw_transactions
    WHERE type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
    UNION ALL
    SELECT 'is_fraud', isFraud::VARCHAR FROM raw_transactions WHERE isFraud NOT IN (0, 1)
    UNION ALL
    SELECT 'is_flagged_fraud', isFlaggedFraud::VARCHAR FROM raw_transactions
    WHERE isFlaggedFraud NOT IN (0, 1)
)
SELECT column_name, bad_value, count(*) AS n_records FROM findings GROUP BY ALL
