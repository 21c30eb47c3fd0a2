SELECT transactionID, nameOrig, "timestamp", amount,
       count(*) OVER history AS n_prior,
       max("timestamp") OVER history AS previous_time,
       avg(amount) FILTER (isfinite(amount) AND amount > 0) OVER history AS usual_amount,
       CASE WHEN nameDest IS NOT NULL
            THEN rank() OVER (PARTITION BY nameOrig, nameDest ORDER BY "timestamp") = 1 END AS new_recipient
FROM raw_transactions
WHERE nameOrig IS NOT NULL AND "timestamp" IS NOT NULL
WINDOW history AS (PARTITION BY nameOrig ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
