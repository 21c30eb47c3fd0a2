-- The values of all three dimensions, numbered in the order in which the loads brought them.
WITH sightings AS (
    SELECT type, nameOrig, nameDest, DATE '-infinity' AS load_date FROM raw_transactions
    UNION ALL
    SELECT type, nameOrig, nameDest, load_date FROM transaction_loads
)
SELECT field, value, nullif(min(load_date), DATE '-infinity') AS added_on,
       row_number() OVER (PARTITION BY field ORDER BY min(load_date), value NULLS FIRST) AS id
FROM sightings UNPIVOT INCLUDE NULLS (value FOR field IN (type, nameOrig, nameDest))
GROUP BY field, value
