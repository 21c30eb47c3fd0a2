SELECT transactionID AS id_transaction, step, "timestamp" AS date_transaction,
       type AS payment_type, amount, nameOrig AS name_sender,
       oldbalanceOrg AS old_balance_sender, newbalanceOrig AS new_balance_sender,
       nameDest AS name_recipient,
       oldbalanceDest AS old_balance_recipient, newbalanceDest AS new_balance_recipient,
       MAP {0: 'Not Fraud', 1: 'Fraud'}[isFraud] AS is_fraud,
       MAP {0: 'Not Fraud', 1: 'Fraud'}[isFlaggedFraud] AS is_flagged_fraud
FROM raw_transactions
