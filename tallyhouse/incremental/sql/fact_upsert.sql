-- uses: transactions_upsert, stable_keys
WITH staged AS (
    SELECT transactionID AS id_transaction, step, "timestamp" AS date_transaction,
           type AS payment_type, amount, nameOrig AS name_sender,
           oldbalanceOrg AS old_balance_sender, newbalanceOrig AS new_balance_sender,
           nameDest AS name_recipient,
           oldbalanceDest AS old_balance_recipient, newbalanceDest AS new_balance_recipient,
           MAP {0: 'Not Fraud', 1: 'Fraud'}[isFraud] AS is_fraud,
           MAP {0: 'Not Fraud', 1: 'Fraud'}[isFlaggedFraud] AS is_flagged_fraud
    FROM transactions_upsert
)
SELECT staged.* EXCLUDE (payment_type), t.id AS id_payment_type, s.id AS id_sender, r.id AS id_recipient
FROM staged
JOIN stable_keys t ON t.field = 'type' AND t.value = payment_type
JOIN stable_keys s ON s.field = 'nameOrig' AND s.value = name_sender
JOIN stable_keys r ON r.field = 'nameDest' AND r.value = name_recipient
