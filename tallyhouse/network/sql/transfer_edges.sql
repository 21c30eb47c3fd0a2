-- Every transfer between two different, named accounts.
SELECT nameOrig AS src, nameDest AS dst, (isFraud = 1) IS TRUE AS fraud, "timestamp" AS sent_at
FROM raw_transactions
WHERE type = 'TRANSFER' AND nameOrig <> nameDest
