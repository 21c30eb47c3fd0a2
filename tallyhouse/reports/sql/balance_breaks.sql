-- uses: customer_postings
SELECT account, transactionID, "timestamp", side, old_balance,
       lag(transactionID) OVER in_order AS previous_id,
       lag(new_balance) OVER in_order AS expected_balance
FROM (SELECT DISTINCT * FROM customer_postings)
WHERE transactionID IS NOT NULL AND isfinite(old_balance) AND isfinite(new_balance)
WINDOW in_order AS (PARTITION BY account
                    ORDER BY "timestamp", transactionID, side DESC, old_balance, new_balance)
QUALIFY abs(old_balance - expected_balance) > 0.005
