-- What the checks of a sound star schema find: every row checked and no failure.
-- uses: dim_payment_type, dim_sender, dim_recipient, warehouse_build
WITH dimensions (model, n_values) AS (
    VALUES ('dim_payment_type', (SELECT count(*) FROM dim_payment_type)),
           ('dim_sender', (SELECT count(*) FROM dim_sender)),
           ('dim_recipient', (SELECT count(*) FROM dim_recipient))
)
SELECT model, 'dense_keys' AS check_name, n_values AS n_checked, CAST(0 AS BIGINT) AS failures
FROM dimensions
UNION ALL
SELECT model, 'relationship', (SELECT count(*) FROM warehouse_build), 0 FROM dimensions
UNION ALL
SELECT 'fact', 'row_count', count(*), 0 FROM warehouse_build
