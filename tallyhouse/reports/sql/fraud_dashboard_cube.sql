SELECT ['day_type', 'day', 'type', 'all'][grouping(p_day, payment_type) + 1] AS grain,
       p_day, payment_type,
       count(*) AS n_rows,
       count(*) FILTER (isFraud = 1) AS n_fraud,
       count(*) FILTER (isFlaggedFraud = 1) AS n_flagged,
       count(DISTINCT nameOrig) AS n_senders,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
       coalesce(sum(amount) FILTER (isfinite(amount) AND isFraud = 1), 0) AS fraud_amount,
       n_fraud / n_rows AS fraud_rate
FROM (SELECT *, CAST("timestamp" AS DATE) AS p_day, type AS payment_type FROM raw_transactions)
WHERE type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
GROUP BY CUBE (p_day, payment_type)
HAVING n_rows > 0
