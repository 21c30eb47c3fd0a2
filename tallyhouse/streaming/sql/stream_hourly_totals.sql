-- uses: message_transactions
SELECT date_trunc('hour', "timestamp") AS hour_start, type AS payment_type, count(*) AS n_messages,
       count(*) FILTER (isFraud = 1) AS n_fraud, count(*) FILTER (isFlaggedFraud = 1) AS n_flagged,
       coalesce(sum(amount), 0) AS total_amount
FROM message_transactions
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
