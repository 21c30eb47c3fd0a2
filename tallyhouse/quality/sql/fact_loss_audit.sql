SELECT type IS NULL AS no_type, nameOrig IS NULL AS no_sender, nameDest IS NULL AS no_recipient,
       (type || nameOrig || nameDest) IS NOT NULL AS in_fact,
       count(*) AS n_rows,
       count(*) FILTER (isFraud = 1) AS n_fraud,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM raw_transactions
GROUP BY ALL
