-- uses: transfer_edges
WITH RECURSIVE reached (account, other) AS (
    SELECT src, dst FROM transfer_edges
    UNION
    SELECT account, dst FROM reached JOIN transfer_edges ON src = other
)
SELECT there.account, min(there.other) AS loop_name, count(*) AS n_accounts
FROM reached there
JOIN reached back ON back.account = there.other AND back.other = there.account
GROUP BY there.account
