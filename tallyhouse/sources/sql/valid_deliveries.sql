-- Every delivery of a valid message, with its 13 fields and its event time.
-- uses: decoded_deliveries
WITH fields AS (
    SELECT message_id, publish_time,
           unnest(json_transform(document, '{
               "transactionID": "BIGINT", "step": "BIGINT", "type": "VARCHAR", "amount": "DOUBLE",
               "nameOrig": "VARCHAR", "oldbalanceOrg": "DOUBLE", "newbalanceOrig": "DOUBLE",
               "nameDest": "VARCHAR", "oldbalanceDest": "DOUBLE", "newbalanceDest": "DOUBLE",
               "isFraud": "BIGINT", "isFlaggedFraud": "BIGINT", "timestamp": "VARCHAR"}'))
    FROM decoded_deliveries
    WHERE reason IS NULL
)
SELECT *, CASE WHEN strftime(try_cast("timestamp" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = "timestamp"
                AND "timestamp" NOT LIKE '0000%' THEN try_cast("timestamp" AS TIMESTAMP) END AS event_time
FROM fields
