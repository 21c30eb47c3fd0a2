-- uses: transfer_edges
WITH legs AS (SELECT src, dst, count(*) AS n FROM transfer_edges GROUP BY ALL)
SELECT a.src AS account_a, b.src AS account_b, c.src AS account_c, a.n + b.n + c.n AS n_transfers
FROM legs a
JOIN legs b ON b.src = a.dst
JOIN legs c ON c.src = b.dst AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src
