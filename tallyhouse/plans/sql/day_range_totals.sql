SELECT CAST("timestamp" AS DATE) AS p_day, type AS payment_type, count(*) AS n_rows,
       count(*) FILTER (isFraud = 1) AS n_fraud,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM raw_transactions
WHERE type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
  AND p_day BETWEEN DATE '2023-07-10' AND DATE '2023-07-16'
GROUP BY ALL
