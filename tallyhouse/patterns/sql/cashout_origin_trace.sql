WITH RECURSIVE payments AS (
    SELECT * FROM raw_transactions
    WHERE nameOrig IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(amount) AND amount > 0
), feeders AS (
    SELECT p.nameOrig AS account, p.amount, p."timestamp" AS paid_at,
           first(f.nameOrig ORDER BY f."timestamp" DESC, f.nameOrig) AS payer,
           max(f."timestamp") AS fed_at
    FROM payments p
    JOIN payments f ON f.type = 'TRANSFER' AND f.nameDest = p.nameOrig AND f.amount = p.amount
     AND f."timestamp" < p."timestamp" AND f."timestamp" >= p."timestamp" - INTERVAL 24 HOUR
    GROUP BY ALL
), trail (transactionID, nameOrig, amount, "timestamp", origin_account, origin_time, n_hops) AS (
    SELECT transactionID, nameOrig, amount, "timestamp", nameOrig, "timestamp", 0::BIGINT
    FROM payments
    WHERE type = 'CASH_OUT'
    UNION ALL
    SELECT transactionID, nameOrig, t.amount, "timestamp", payer, fed_at, n_hops + 1
    FROM trail t
    JOIN feeders f ON account = origin_account AND f.amount = t.amount AND paid_at = origin_time
)
SELECT *
FROM trail t
ANTI JOIN feeders f ON account = origin_account AND f.amount = t.amount AND paid_at = origin_time
WHERE n_hops > 0
