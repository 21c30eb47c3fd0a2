SELECT type AS payment_type,
       CASE WHEN (isfinite(amount) AND isfinite(oldbalanceOrg) AND isfinite(newbalanceOrig)) IS NOT TRUE
                THEN 'unknown'
            WHEN abs(abs(newbalanceOrig - oldbalanceOrg) - abs(amount)) <= 0.005 THEN 'ok'
            ELSE 'off' END AS sender_status,
       CASE WHEN (isfinite(amount) AND isfinite(oldbalanceDest) AND isfinite(newbalanceDest)) IS NOT TRUE
                 OR nameDest LIKE 'M%' THEN 'unknown'
            WHEN abs(abs(newbalanceDest - oldbalanceDest) - abs(amount)) <= 0.005 THEN 'ok'
            ELSE 'off' END AS recipient_status,
       count(*) AS n_rows,
       count(*) FILTER (isFraud = 1) AS n_fraud
FROM raw_transactions
GROUP BY ALL
