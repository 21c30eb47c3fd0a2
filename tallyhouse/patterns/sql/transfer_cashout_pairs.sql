SELECT DISTINCT t.transactionID AS transfer_id, c.transactionID AS cashout_id,
       t.nameOrig AS payer, t.nameDest AS mule, t.amount,
       t."timestamp" AS transfer_time, c."timestamp" AS cashout_time
FROM raw_transactions t
JOIN raw_transactions c ON c.nameOrig = t.nameDest AND c.amount = t.amount
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND isfinite(t.amount) AND t.amount > 0
  AND c."timestamp" BETWEEN t."timestamp" AND t."timestamp" + INTERVAL 24 HOUR
