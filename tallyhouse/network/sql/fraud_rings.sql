-- uses: transfer_edges
WITH RECURSIVE links AS (
    SELECT src, dst FROM transfer_edges WHERE fraud
    UNION
    SELECT dst, src FROM transfer_edges WHERE fraud
), reached (account, other) AS (
    SELECT src, src FROM links
    UNION
    SELECT account, dst FROM reached JOIN links ON src = other
), members AS (
    SELECT account, min(other) AS ring,
           (SELECT count(*) FROM transfer_edges WHERE fraud AND src = account) AS n_sent
    FROM reached
    GROUP BY account
)
SELECT account, ring, count(*) OVER (PARTITION BY ring) AS n_accounts,
       (sum(n_sent) OVER (PARTITION BY ring))::BIGINT AS n_transfers
FROM members
