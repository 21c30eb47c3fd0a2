WITH counts AS (
    SELECT CAST("timestamp" AS DATE) AS p_day, nameDest AS name_recipient,
           count(*) AS n_fraud, count(DISTINCT nameOrig) AS n_senders,
           coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS fraud_amount
    FROM raw_transactions
    WHERE isFraud = 1 AND nameDest IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY ALL
)
SELECT p_day,
       row_number() OVER (PARTITION BY p_day ORDER BY n_fraud DESC, n_senders DESC, name_recipient) AS place,
       name_recipient, n_fraud, n_senders, fraud_amount
FROM counts
QUALIFY place <= 10
