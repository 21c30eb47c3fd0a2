-- uses: load_winners, transactions_upsert
WITH states AS (
    SELECT "timestamp", false AS later, NULL AS amount,
           transactionID IN (SELECT transactionID FROM load_winners) AS touched
    FROM raw_transactions
    UNION ALL
    SELECT "timestamp", true, amount, load_date IS NOT NULL FROM transactions_upsert
)
SELECT CAST("timestamp" AS DATE) AS p_day,
       count(*) FILTER (NOT later) AS n_before,
       count(*) FILTER (later) AS n_after,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS amount_after,
       count(*) FILTER (touched) > 0 AS rewritten
FROM states
GROUP BY ALL
