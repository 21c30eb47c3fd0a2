-- uses: message_transactions
SELECT nameDest AS name_recipient,
       time_bucket(INTERVAL 15 MINUTE, "timestamp") - to_minutes(minutes_back) AS window_start,
       count(*) AS n_messages, count(*) FILTER (isFraud = 1) AS n_fraud,
       coalesce(sum(amount), 0) AS total_amount
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM message_transactions)
WHERE nameDest IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
HAVING n_messages >= 3
