SELECT transactionID, step, "timestamp",
       1 + date_diff('hour', TIMESTAMP '2023-07-01', date_trunc('hour', "timestamp")) AS expected_step,
       CASE WHEN step IS NULL OR "timestamp" IS NULL THEN 'missing'
            WHEN step NOT BETWEEN 1 AND 744 THEN 'out_of_range'
            WHEN step <> expected_step THEN 'mismatch' END AS problem
FROM raw_transactions
WHERE problem IS NOT NULL
