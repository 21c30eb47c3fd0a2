-- uses: message_transactions
SELECT nameOrig AS name_sender, count(*) AS n_messages, count(*) FILTER (isFraud = 1) AS n_fraud,
       coalesce(sum(amount), 0) AS total_amount,
       last(newbalanceOrig ORDER BY "timestamp", message_id)
           FILTER ("timestamp" IS NOT NULL AND newbalanceOrig IS NOT NULL) AS balance,
       max("timestamp") FILTER (newbalanceOrig IS NOT NULL) AS balance_time
FROM message_transactions
WHERE nameOrig IS NOT NULL
GROUP BY nameOrig
