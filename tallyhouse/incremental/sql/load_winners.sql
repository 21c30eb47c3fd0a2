-- The last loaded version of each transaction id.
SELECT transactionID, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig,
       nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, "timestamp", load_date
FROM transaction_loads
WHERE transactionID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transactionID ORDER BY load_date DESC, change_id DESC) = 1
