WITH members AS (
    SELECT nameOrig, nameDest, count(*) OVER (PARTITION BY nameOrig) AS size
    FROM raw_transactions
    WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL
    GROUP BY nameOrig, nameDest
    QUALIFY size >= 5
)
SELECT a.nameOrig AS sender_a, b.nameOrig AS sender_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS similarity
FROM members a
JOIN members b ON a.nameDest = b.nameDest AND a.nameOrig < b.nameOrig
GROUP BY a.nameOrig, a.size, b.nameOrig, b.size
HAVING similarity >= 0.5
