-- uses: message_transactions
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, "timestamp") AS window_start,
           publish_time > window_start + INTERVAL 40 MINUTE AS late
    FROM message_transactions
    WHERE "timestamp" IS NOT NULL
)
SELECT window_start, count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       count(*) FILTER (NOT late AND isFraud = 1) AS n_fraud,
       coalesce(sum(amount) FILTER (NOT late), 0) AS total_amount
FROM placed
GROUP BY window_start
