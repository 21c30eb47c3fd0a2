-- The stretches between neighbouring landed ids, with the loaded ids that fall into each.
WITH neighbours AS (
    SELECT transactionID AS low, lead(transactionID) OVER (ORDER BY transactionID) AS high
    FROM raw_transactions
    WHERE transactionID IS NOT NULL
)
SELECT low + 1 AS first_missing,
       high - 1 AS last_missing,
       count(DISTINCT loaded.transactionID) AS n_loaded_since
FROM (SELECT * FROM neighbours WHERE CAST(high AS HUGEINT) - low > 1)
LEFT JOIN transaction_loads loaded ON loaded.transactionID > low AND loaded.transactionID < high
GROUP BY low, high
