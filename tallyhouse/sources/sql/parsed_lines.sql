-- Every data line with its readable values and the first field, if any, that is not readable.
-- uses: export_fields
WITH readings AS (
    SELECT *,
           [CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN try_cast(x AS BIGINT) END FOR x IN f] AS i,
           [CASE WHEN regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END FOR x IN f] AS d,
           CASE WHEN strftime(try_cast(f[13] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[13]
                 AND f[13] NOT LIKE '0000%' THEN try_cast(f[13] AS TIMESTAMP) END AS t
    FROM export_fields
)
SELECT file_name, line_no, line_text, accepted, len(f) AS n_fields, f[13] AS time_text,
       i[1] AS transactionID, i[2] AS step, f[3] AS type, d[4] AS amount,
       f[5] AS nameOrig, d[6] AS oldbalanceOrg, d[7] AS newbalanceOrig,
       f[8] AS nameDest, d[9] AS oldbalanceDest, d[10] AS newbalanceDest,
       i[11] AS isFraud, i[12] AS isFlaggedFraud, t AS "timestamp",
       CASE WHEN len(f) <> 13 THEN NULL
            WHEN f[1] <> '' AND i[1] IS NULL THEN 'transactionID'
            WHEN f[2] <> '' AND i[2] IS NULL THEN 'step'
            WHEN f[4] <> '' AND d[4] IS NULL THEN 'amount'
            WHEN f[6] <> '' AND d[6] IS NULL THEN 'oldbalanceOrg'
            WHEN f[7] <> '' AND d[7] IS NULL THEN 'newbalanceOrig'
            WHEN f[9] <> '' AND d[9] IS NULL THEN 'oldbalanceDest'
            WHEN f[10] <> '' AND d[10] IS NULL THEN 'newbalanceDest'
            WHEN f[11] <> '' AND i[11] IS NULL THEN 'isFraud'
            WHEN f[12] <> '' AND i[12] IS NULL THEN 'isFlaggedFraud'
            WHEN f[13] <> '' AND t IS NULL THEN 'timestamp' END AS bad_field,
       n_fields = 13 AND bad_field IS NULL AS valid
FROM readings
