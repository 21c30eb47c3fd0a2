-- Both sides of every timed transaction, merchants aside.
SELECT *
FROM (SELECT nameOrig AS account, transactionID, "timestamp", 'sender' AS side,
             oldbalanceOrg AS old_balance, newbalanceOrig AS new_balance
      FROM raw_transactions
      UNION ALL
      SELECT nameDest, transactionID, "timestamp", 'recipient', oldbalanceDest, newbalanceDest
      FROM raw_transactions)
WHERE account NOT LIKE 'M%' AND "timestamp" IS NOT NULL
