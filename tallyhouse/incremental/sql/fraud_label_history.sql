WITH states AS (
    SELECT transactionID, max(isFraud) AS isFraud, NULL::DATE AS valid_from
    FROM raw_transactions
    GROUP BY transactionID
    UNION ALL
    SELECT transactionID, last(isFraud ORDER BY change_id), load_date
    FROM transaction_loads
    GROUP BY transactionID, load_date
), changes AS (
    SELECT * FROM states
    WHERE transactionID IS NOT NULL
    WINDOW in_time AS (PARTITION BY transactionID ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR isFraud IS DISTINCT FROM lag(isFraud) OVER in_time
)
SELECT transactionID, row_number() OVER in_time AS version_no, isFraud, valid_from,
       lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY transactionID ORDER BY valid_from NULLS FIRST)
