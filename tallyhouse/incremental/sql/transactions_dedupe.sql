SELECT *, count(*) OVER (PARTITION BY transactionID) AS n_rows
FROM raw_transactions
WHERE transactionID IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transactionID
    ORDER BY "timestamp" DESC NULLS LAST, step DESC NULLS LAST, type DESC NULLS LAST,
             amount DESC NULLS LAST, nameOrig DESC NULLS LAST, oldbalanceOrg DESC NULLS LAST,
             newbalanceOrig DESC NULLS LAST, nameDest DESC NULLS LAST, oldbalanceDest DESC NULLS LAST,
             newbalanceDest DESC NULLS LAST, isFraud DESC NULLS LAST, isFlaggedFraud DESC NULLS LAST) = 1
