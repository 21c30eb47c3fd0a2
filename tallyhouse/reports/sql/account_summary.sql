WITH roles AS (
    SELECT nameOrig AS account, nameDest AS other, true AS sent, * FROM raw_transactions
    UNION ALL
    SELECT nameDest, nameOrig, false, * FROM raw_transactions
)
SELECT account, account LIKE 'M%' AS is_merchant,
       count(*) FILTER (sent) AS n_sent,
       count(*) FILTER (NOT sent) AS n_received,
       coalesce(sum(amount) FILTER (sent AND isfinite(amount)), 0) AS amount_sent,
       coalesce(sum(amount) FILTER (NOT sent AND isfinite(amount)), 0) AS amount_received,
       count(*) FILTER (sent AND isFraud = 1) AS n_fraud_sent,
       count(*) FILTER (NOT sent AND isFraud = 1) AS n_fraud_received,
       count(DISTINCT other) FILTER (other <> account) AS n_counterparties,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM roles
WHERE account IS NOT NULL
GROUP BY account
