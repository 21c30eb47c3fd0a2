-- The ids of each load by how their last row differs from the version before it.
-- uses: transactions_dedupe
WITH versions AS (
    (SELECT * EXCLUDE (change_id) FROM transaction_loads WHERE transactionID IS NOT NULL
     QUALIFY row_number() OVER (PARTITION BY transactionID, load_date ORDER BY change_id DESC) = 1)
    UNION ALL BY NAME
    SELECT * EXCLUDE (n_rows) FROM transactions_dedupe
), compared AS (
    SELECT *, lag(versions) OVER (PARTITION BY transactionID ORDER BY load_date NULLS FIRST) AS old
    FROM versions
), differences AS (
    SELECT load_date, old IS NULL AS is_new, [name FOR name IN [
        if(step IS DISTINCT FROM old.step, 'step', NULL),
        if(type IS DISTINCT FROM old.type, 'type', NULL),
        if(amount IS DISTINCT FROM old.amount, 'amount', NULL),
        if(nameOrig IS DISTINCT FROM old.nameOrig, 'nameOrig', NULL),
        if(oldbalanceOrg IS DISTINCT FROM old.oldbalanceOrg, 'oldbalanceOrg', NULL),
        if(newbalanceOrig IS DISTINCT FROM old.newbalanceOrig, 'newbalanceOrig', NULL),
        if(nameDest IS DISTINCT FROM old.nameDest, 'nameDest', NULL),
        if(oldbalanceDest IS DISTINCT FROM old.oldbalanceDest, 'oldbalanceDest', NULL),
        if(newbalanceDest IS DISTINCT FROM old.newbalanceDest, 'newbalanceDest', NULL),
        if(isFraud IS DISTINCT FROM old.isFraud, 'isFraud', NULL),
        if(isFlaggedFraud IS DISTINCT FROM old.isFlaggedFraud, 'isFlaggedFraud', NULL),
        if("timestamp" IS DISTINCT FROM old."timestamp", 'timestamp', NULL)
    ] IF name IS NOT NULL AND old IS NOT NULL] AS changed_fields
    FROM compared
    WHERE load_date IS NOT NULL
)
SELECT load_date,
       CASE WHEN is_new THEN 'new' WHEN len(changed_fields) > 0 THEN 'corrected'
            ELSE 'resent' END AS outcome,
       changed_fields, count(*) AS n_ids
FROM differences
GROUP BY ALL
