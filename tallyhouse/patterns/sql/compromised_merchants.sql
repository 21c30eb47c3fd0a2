WITH payments AS (
    SELECT * FROM raw_transactions
    WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL AND "timestamp" IS NOT NULL
), thefts AS (
    SELECT * FROM payments WHERE type = 'TRANSFER' AND isFraud = 1
), victims AS (
    SELECT nameOrig, min("timestamp") AS robbed_at FROM thefts
    WHERE nameOrig NOT IN (SELECT nameDest FROM thefts)
    GROUP BY nameOrig
), merchants AS (
    SELECT nameDest AS merchant,
           count(DISTINCT nameOrig) FILTER (
               "timestamp" < robbed_at AND robbed_at <= "timestamp" + INTERVAL 168 HOUR
           ) AS n_victims,
           count(DISTINCT nameOrig) AS n_customers
    FROM payments LEFT JOIN victims USING (nameOrig)
    WHERE starts_with(nameDest, 'M')
    GROUP BY nameDest
)
SELECT *, n_victims / n_customers / (SELECT sum(n_victims) / sum(n_customers) FROM merchants) AS lift
FROM merchants
WHERE n_victims > 0
