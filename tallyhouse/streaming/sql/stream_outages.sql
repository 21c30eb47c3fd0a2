-- Pauses of half an hour or more between publish times, with the payments made inside them.
-- uses: message_transactions
WITH pauses AS (
    SELECT lag(publish_time) OVER (ORDER BY publish_time) AS silent_from,
           publish_time AS silent_until
    FROM (SELECT DISTINCT publish_time FROM topic_messages)
    QUALIFY silent_until >= silent_from + INTERVAL 30 MINUTES
)
SELECT silent_from, silent_until, count(message_id) AS n_held_up
FROM pauses
LEFT JOIN message_transactions ON "timestamp" > silent_from AND "timestamp" < silent_until
GROUP BY ALL
