-- uses: customer_postings
WITH days AS (
    SELECT DATE '2023-07-01' + n::INTEGER AS p_day FROM range(31) offsets (n)
), closings AS (
    SELECT p_day, account,
           last(new_balance ORDER BY "timestamp", transactionID NULLS FIRST, new_balance) AS balance
    FROM days
    LEFT JOIN customer_postings ON CAST("timestamp" AS DATE) <= p_day AND isfinite(new_balance)
    GROUP BY ALL
)
SELECT p_day, count(account) AS n_accounts, count(*) FILTER (balance = 0) AS n_empty,
       coalesce(sum(balance), 0) AS total_balance
FROM closings
GROUP BY p_day
