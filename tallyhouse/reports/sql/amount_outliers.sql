WITH ranked AS (
    SELECT transactionID, type, amount, isFraud,
           count(*) OVER (PARTITION BY type ORDER BY amount) AS n_up_to,
           count(*) OVER (PARTITION BY type) AS n
    FROM raw_transactions
    WHERE isfinite(amount)
)
SELECT transactionID, type, amount, isFraud,
       min(amount) FILTER (100 * n_up_to >= 50 * n) OVER (PARTITION BY type) AS p50,
       min(amount) FILTER (100 * n_up_to >= 99 * n) OVER (PARTITION BY type) AS p99
FROM ranked
QUALIFY amount > p99
