-- A value is put in a list so that null counts as a value of its own.
-- uses: message_transactions
WITH ids AS (
    SELECT transactionID, count(*) FILTER (message_id IS NULL) AS n_batch, count(message_id) AS n_stream, [
        if(count(DISTINCT [step]) > 1, 'step', NULL),
        if(count(DISTINCT [type]) > 1, 'type', NULL),
        if(count(DISTINCT [amount]) > 1, 'amount', NULL),
        if(count(DISTINCT [nameOrig]) > 1, 'nameOrig', NULL),
        if(count(DISTINCT [oldbalanceOrg]) > 1, 'oldbalanceOrg', NULL),
        if(count(DISTINCT [newbalanceOrig]) > 1, 'newbalanceOrig', NULL),
        if(count(DISTINCT [nameDest]) > 1, 'nameDest', NULL),
        if(count(DISTINCT [oldbalanceDest]) > 1, 'oldbalanceDest', NULL),
        if(count(DISTINCT [newbalanceDest]) > 1, 'newbalanceDest', NULL),
        if(count(DISTINCT [isFraud]) > 1, 'isFraud', NULL),
        if(count(DISTINCT [isFlaggedFraud]) > 1, 'isFlaggedFraud', NULL),
        if(count(DISTINCT ["timestamp"]) > 1, 'timestamp', NULL)
    ] AS checks
    FROM (FROM raw_transactions UNION ALL BY NAME FROM message_transactions)
    WHERE transactionID IS NOT NULL
    GROUP BY transactionID
)
SELECT transactionID, n_batch, n_stream,
       CASE WHEN n_stream = 0 THEN 'batch_only'
            WHEN n_batch = 0 THEN 'stream_only'
            WHEN list_count(checks) > 0 THEN 'differs'
            ELSE 'match' END AS status,
       [name FOR name IN checks IF name IS NOT NULL AND n_batch > 0 AND n_stream > 0] AS differing_fields
FROM ids
