SELECT transactionID, nameDest, "timestamp",
       count(*) OVER (in_time RANGE INTERVAL 1 HOUR PRECEDING EXCLUDE GROUP) AS n_1h,
       count(*) OVER (in_time RANGE INTERVAL 24 HOUR PRECEDING EXCLUDE GROUP) AS n_24h,
       coalesce(sum(amount) FILTER (isfinite(amount) AND amount > 0)
                OVER (in_time RANGE INTERVAL 24 HOUR PRECEDING EXCLUDE GROUP), 0) AS amount_24h,
       count(*) FILTER (isFraud = 1)
           OVER (in_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS n_prior_fraud
FROM raw_transactions
WHERE nameDest IS NOT NULL AND "timestamp" IS NOT NULL
WINDOW in_time AS (PARTITION BY nameDest ORDER BY "timestamp")
