-- uses: staging_transactions, stream_upsert
SELECT *, 'batch' AS origin FROM staging_transactions
UNION ALL
SELECT * EXCLUDE (message_id, publish_time), 'stream'
FROM stream_upsert ANTI JOIN staging_transactions USING (id_transaction)
