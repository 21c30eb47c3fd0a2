SELECT transactionID AS id_transaction, count(*) AS n_records, count(DISTINCT r) AS n_versions
FROM raw_transactions r
GROUP BY transactionID
HAVING count(transactionID) > 1
