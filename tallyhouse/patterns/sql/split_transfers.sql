SELECT DISTINCT nameOrig AS name_sender, nameDest AS name_recipient, "timestamp" AS window_end,
       count(*) OVER last_day AS n_transfers, sum(amount) OVER last_day AS total_amount
FROM (SELECT DISTINCT * FROM raw_transactions)
WHERE type = 'TRANSFER' AND amount > 0 AND amount <= 200000
  AND nameOrig IS NOT NULL AND nameDest IS NOT NULL AND "timestamp" IS NOT NULL
WINDOW last_day AS (PARTITION BY nameOrig, nameDest ORDER BY "timestamp"
                    RANGE INTERVAL '23:59:59.999999' PRECEDING)
QUALIFY total_amount > 200000.005
