-- The size of each model that the batch job builds from the landed rows.
-- uses: csv_to_parquet
WITH landed AS (
    SELECT * REPLACE (if(isFraud IN (0, 1), isFraud, NULL) AS isFraud,
                      if(isFlaggedFraud IN (0, 1), isFlaggedFraud, NULL) AS isFlaggedFraud)
    FROM csv_to_parquet
), fact AS (
    SELECT * FROM landed WHERE type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
), cases AS (
    SELECT DISTINCT nameOrig, nameDest, "timestamp", type, isFraud, isFlaggedFraud
    FROM fact
    WHERE 1 IN (isFraud, isFlaggedFraud)
), failures AS (
    SELECT 12 - list_count([UNPACK(COLUMNS(* EXCLUDE amount)::VARCHAR)]) AS n FROM landed
    UNION ALL
    SELECT 1 FROM landed GROUP BY transactionID HAVING count(transactionID) > 1
    UNION ALL
    SELECT 1 FROM landed WHERE type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER') GROUP BY type
), sizes (models, layer, n_rows, n_details, total_amount) AS (
    SELECT ['raw'], 'source', count(*), NULL, coalesce(sum(amount), 0) FROM landed
    UNION ALL
    SELECT ['staging_transactions'], 'staging', count(*), NULL, coalesce(sum(amount), 0) FROM landed
    UNION ALL
    SELECT ['staging_tests'], 'staging', 16, coalesce(sum(n), 0)::BIGINT, NULL FROM failures
    UNION ALL
    SELECT ['dim_payment_type'], 'warehouse', count(DISTINCT [type]), NULL, NULL FROM landed
    UNION ALL
    SELECT ['dim_sender'], 'warehouse', count(DISTINCT [nameOrig]), NULL, NULL FROM landed
    UNION ALL
    SELECT ['dim_recipient'], 'warehouse', count(DISTINCT [nameDest]), NULL, NULL FROM landed
    UNION ALL
    SELECT ['fact'], 'warehouse', count(*), NULL, coalesce(sum(amount), 0) FROM fact
    UNION ALL
    SELECT ['nested_recipient'], 'datamart', count(DISTINCT nameDest), count(*), NULL FROM cases
    UNION ALL
    SELECT ['nested_sender'], 'datamart', count(DISTINCT nameOrig), count(*), NULL FROM cases
    UNION ALL
    SELECT ['partitioned_dates', 'clustered_fraud', 'clustered_payment_type'], 'datamart',
           count(*), NULL, coalesce(sum(amount), 0)
    FROM fact
)
SELECT unnest(models) AS model, layer, n_rows, n_details, total_amount FROM sizes
