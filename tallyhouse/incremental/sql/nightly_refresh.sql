-- The size of each model after the first build and after each nightly load.
WITH runs AS (
    SELECT 0 AS run_no, NULL::DATE AS run_date
    UNION ALL
    SELECT row_number() OVER (ORDER BY load_date), load_date
    FROM (SELECT DISTINCT load_date FROM transaction_loads)
), loaded AS (
    SELECT run_no, l.* FROM runs JOIN transaction_loads l ON load_date <= run_date
), winners AS (
    SELECT * EXCLUDE (change_id, load_date) FROM loaded
    WHERE transactionID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_no, transactionID
                               ORDER BY load_date DESC, change_id DESC) = 1
), landed AS (
    SELECT run_no, r.* FROM runs, raw_transactions r
), seen AS (
    SELECT run_no, type, nameOrig, nameDest FROM landed
    UNION ALL
    SELECT run_no, type, nameOrig, nameDest FROM loaded
), merged AS (
    SELECT * REPLACE (if(isFraud IN (0, 1), isFraud, NULL) AS isFraud,
                      if(isFlaggedFraud IN (0, 1), isFlaggedFraud, NULL) AS isFlaggedFraud,
                      if(isfinite(amount), amount, NULL) AS amount)
    FROM (SELECT * FROM landed ANTI JOIN winners USING (run_no, transactionID)
          UNION ALL BY NAME SELECT * FROM winners)
), fact AS (
    SELECT * FROM merged WHERE type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
), cases AS (
    SELECT DISTINCT run_no, nameOrig, nameDest, "timestamp", type, isFraud, isFlaggedFraud
    FROM fact
    WHERE 1 IN (isFraud, isFlaggedFraud)
), failures AS (
    SELECT run_no, 12 - list_count([UNPACK(COLUMNS(* EXCLUDE (amount, run_no))::VARCHAR)]) AS n
    FROM merged
    UNION ALL
    SELECT run_no, 1 FROM merged GROUP BY run_no, transactionID HAVING count(transactionID) > 1
    UNION ALL
    SELECT run_no, 1 FROM merged
    WHERE type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
    GROUP BY run_no, type
), sizes (run_no, kind, n, details, money) AS (
    SELECT run_no, 'raw', count(*), NULL, sum(amount) FROM merged GROUP BY 1
    UNION ALL SELECT run_no, 'fact', count(*), NULL, sum(amount) FROM fact GROUP BY 1
    UNION ALL SELECT run_no, 'tests', 16, sum(n), NULL FROM runs LEFT JOIN failures USING (run_no) GROUP BY 1
    UNION ALL SELECT run_no, 'types', count(DISTINCT [type]), NULL, NULL FROM seen GROUP BY 1
    UNION ALL SELECT run_no, 'senders', count(DISTINCT [nameOrig]), NULL, NULL FROM seen GROUP BY 1
    UNION ALL SELECT run_no, 'recipients', count(DISTINCT [nameDest]), NULL, NULL FROM seen GROUP BY 1
    UNION ALL SELECT run_no, 'received', count(DISTINCT nameDest), count(*), NULL FROM cases GROUP BY 1
    UNION ALL SELECT run_no, 'sent', count(DISTINCT nameOrig), count(*), NULL FROM cases GROUP BY 1
), models (model, kind) AS (
    VALUES ('raw', 'raw'), ('staging_transactions', 'raw'), ('staging_tests', 'tests'),
           ('dim_payment_type', 'types'), ('dim_sender', 'senders'),
           ('dim_recipient', 'recipients'), ('fact', 'fact'), ('nested_recipient', 'received'),
           ('nested_sender', 'sent'), ('partitioned_dates', 'fact'), ('clustered_fraud', 'fact'),
           ('clustered_payment_type', 'fact')
)
SELECT run_no, run_date AS load_date, model, coalesce(n, 0) AS n_rows,
       if(kind IN ('tests', 'received', 'sent'), coalesce(details, 0), NULL)::BIGINT AS n_details,
       if(kind IN ('raw', 'fact'), coalesce(money, 0), NULL) AS total_amount
FROM (SELECT * FROM runs, models) LEFT JOIN sizes USING (run_no, kind)
