-- uses: staging_transactions
WITH null_counts AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE amount)) FROM staging_transactions
), outcomes (column_name, test_name, failures) AS (
    SELECT name, 'not_null', n FROM (UNPIVOT null_counts ON COLUMNS(*) INTO NAME name VALUE n)
    UNION ALL
    SELECT 'id_transaction', 'unique', count(*)
    FROM (SELECT 1 FROM staging_transactions GROUP BY id_transaction HAVING count(id_transaction) > 1)
    UNION ALL
    SELECT 'payment_type', 'accepted_values', count(DISTINCT payment_type)
    FROM staging_transactions
    WHERE payment_type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
    UNION ALL
    SELECT 'is_fraud', 'accepted_values', count(DISTINCT is_fraud)
    FROM staging_transactions
    WHERE is_fraud NOT IN ('Fraud', 'Not Fraud')
    UNION ALL
    SELECT 'is_flagged_fraud', 'accepted_values', count(DISTINCT is_flagged_fraud)
    FROM staging_transactions
    WHERE is_flagged_fraud NOT IN ('Fraud', 'Not Fraud')
)
SELECT *, if(failures > 0, 'WARN', 'PASS') AS status FROM outcomes
