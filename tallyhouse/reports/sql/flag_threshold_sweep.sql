SELECT DISTINCT amount AS threshold,
       count(*) OVER above AS n_flagged,
       count(*) FILTER (isFraud = 1) OVER above AS n_caught,
       n_caught / nullif(n_flagged, 0) AS flag_precision,
       n_caught / nullif(sum(isFraud) OVER (), 0) AS flag_recall
FROM raw_transactions
WHERE type = 'TRANSFER' AND isfinite(amount) AND isFraud IN (0, 1)
WINDOW above AS (ORDER BY amount RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
