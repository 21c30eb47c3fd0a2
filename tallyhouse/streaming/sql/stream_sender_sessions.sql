-- uses: message_transactions
WITH gaps AS (
    SELECT *, "timestamp" > lag("timestamp") OVER (PARTITION BY nameOrig ORDER BY "timestamp")
                            + INTERVAL 30 MINUTE AS after_gap
    FROM message_transactions
    WHERE nameOrig IS NOT NULL AND "timestamp" IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY nameOrig ORDER BY "timestamp") AS session_no
    FROM gaps
)
SELECT nameOrig AS name_sender, min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) AS n_messages, count(*) FILTER (isFraud = 1) AS n_fraud,
       coalesce(sum(amount), 0) AS total_amount
FROM numbered
GROUP BY nameOrig, session_no
