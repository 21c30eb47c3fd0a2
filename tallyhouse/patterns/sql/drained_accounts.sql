WITH drained AS (
    SELECT nameOrig AS name_sender, count(*) AS n_drains, count(*) FILTER (isFraud = 1) AS n_fraud,
           sum(oldbalanceOrg) AS drained_amount, max("timestamp") AS last_drain
    FROM raw_transactions
    WHERE type IN ('TRANSFER', 'CASH_OUT') AND nameOrig IS NOT NULL AND "timestamp" IS NOT NULL
      AND isfinite(oldbalanceOrg) AND oldbalanceOrg > 0 AND newbalanceOrig = 0
    GROUP BY nameOrig
)
SELECT *, (SELECT count(*) FROM raw_transactions
           WHERE nameOrig = name_sender AND "timestamp" > last_drain) AS n_sent_after
FROM drained
