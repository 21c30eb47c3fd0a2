-- uses: transfer_edges
WITH RECURSIVE arrivals (account, arrived_at) AS (
    SELECT dst, sent_at FROM transfer_edges WHERE fraud AND sent_at IS NOT NULL
    UNION
    SELECT dst, sent_at FROM arrivals JOIN transfer_edges ON src = account AND sent_at >= arrived_at
)
SELECT dst AS account, min(sent_at) AS tainted_since, count(*) AS n_tainted, bool_or(fraud) AS direct
FROM transfer_edges
WHERE sent_at IS NOT NULL
  AND (fraud OR sent_at >= (SELECT min(arrived_at) FROM arrivals a WHERE a.account = src))
GROUP BY dst
