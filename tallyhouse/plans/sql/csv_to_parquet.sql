-- uses: parsed_lines
SELECT transactionID, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig,
       nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, "timestamp"
FROM parsed_lines
WHERE accepted AND valid
