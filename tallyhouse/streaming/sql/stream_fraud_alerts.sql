-- uses: message_transactions
WITH listed AS (
    SELECT nameDest FROM raw_transactions WHERE type = 'TRANSFER' AND isFraud = 1
), alerts AS (
    SELECT message_id,
           unnest([if(type = 'TRANSFER' AND amount > 200000, 'over_limit', NULL),
                   if(nameOrig IN (FROM listed), 'listed_sender', NULL),
                   if(nameDest IN (FROM listed), 'listed_recipient', NULL)]) AS alert,
           transactionID, nameOrig, nameDest, amount, "timestamp" AS event_time
    FROM message_transactions
)
SELECT * FROM alerts WHERE alert IS NOT NULL
