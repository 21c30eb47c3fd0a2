-- uses: message_transactions
SELECT t.message_id AS transfer_message, c.message_id AS cashout_message,
       t.nameOrig AS payer, t.nameDest AS mule, t.amount,
       t."timestamp" AS transfer_time, c."timestamp" AS cashout_time
FROM message_transactions t
JOIN message_transactions c ON c.nameOrig = t.nameDest AND c.amount = t.amount
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND t.amount > 0
  AND c."timestamp" BETWEEN t."timestamp" AND t."timestamp" + INTERVAL 24 HOUR
