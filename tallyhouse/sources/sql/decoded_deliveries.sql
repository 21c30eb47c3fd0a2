-- Every delivery with its text and the reason, if any, why it is not a valid message.
WITH texts AS (
    SELECT *, try(decode(payload)) AS body FROM topic_messages
), documents AS (
    -- DuckDB's parser lets NaN, Infinity and trailing commas pass, so they are looked for apart.
    SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
                       regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
                   THEN body END AS document
    FROM texts
), judged AS (
    SELECT *, [name FOR name IN ['transactionID', 'step', 'type', 'amount', 'nameOrig', 'oldbalanceOrg',
                                 'newbalanceOrig', 'nameDest', 'oldbalanceDest', 'newbalanceDest',
                                 'isFraud', 'isFlaggedFraud', 'timestamp']
               IF json_type(document, '$.' || name) <> 'NULL' AND NOT CASE
                   WHEN name IN ('type', 'nameOrig', 'nameDest', 'timestamp')
                       THEN json_type(document, '$.' || name) = 'VARCHAR'
                   WHEN name IN ('transactionID', 'step', 'isFraud', 'isFlaggedFraud')
                       THEN json_type(document, '$.' || name) IN ('BIGINT', 'UBIGINT')
                        AND try_cast(document ->> ('$.' || name) AS BIGINT) IS NOT NULL
                   ELSE json_type(document, '$.' || name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    AND isfinite(try_cast(document ->> ('$.' || name) AS DOUBLE)) END][1] AS bad_field
    FROM documents
)
SELECT message_id, publish_time, payload, document, bad_field,
       CASE WHEN body IS NULL THEN 'bad_encoding'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN bad_field IS NOT NULL THEN 'wrong_type' END AS reason
FROM judged
