-- The lines that become messages: 13 fields and nine readable numbers.
-- uses: parsed_lines
SELECT file_name, line_no, transactionID, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig,
       nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, time_text AS "timestamp"
FROM parsed_lines
WHERE accepted AND n_fields = 13
  AND COLUMNS('transactionID|step|amount|balance|Fraud') IS NOT NULL
