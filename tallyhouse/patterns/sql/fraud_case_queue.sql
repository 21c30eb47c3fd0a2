-- uses: split_transfers, transfer_cashout_pairs
WITH alerts (rule, account, raised_at) AS (
    SELECT 'over_limit', nameOrig, "timestamp" FROM raw_transactions
    WHERE type = 'TRANSFER' AND isfinite(amount) AND amount > 200000
    UNION
    SELECT 'drain', nameOrig, "timestamp" FROM raw_transactions
    WHERE type IN ('TRANSFER', 'CASH_OUT')
      AND isfinite(oldbalanceOrg) AND oldbalanceOrg > 0 AND newbalanceOrig = 0
    UNION
    SELECT 'split', name_sender, window_end FROM split_transfers
    UNION
    SELECT 'pass_through', mule, cashout_time FROM transfer_cashout_pairs
), marked AS (
    SELECT *, coalesce(raised_at > lag(raised_at) OVER (PARTITION BY account ORDER BY raised_at)
                                   + INTERVAL 24 HOUR, true) AS opens
    FROM alerts
    WHERE account IS NOT NULL AND raised_at IS NOT NULL
), placed AS (
    SELECT *, max(if(opens, raised_at, NULL))
                  OVER (PARTITION BY account ORDER BY raised_at) AS opened_at
    FROM marked
), cases AS (
    SELECT account, opened_at, max(raised_at) AS last_alert, count(*) AS n_alerts,
           list(DISTINCT rule ORDER BY rule) AS rules
    FROM placed
    GROUP BY account, opened_at
)
SELECT *, row_number() OVER (PARTITION BY CAST(opened_at AS DATE)
                             ORDER BY len(rules) DESC, n_alerts DESC, opened_at, account) AS place
FROM cases
