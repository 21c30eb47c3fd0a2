-- uses: staged_messages
SELECT *
FROM staged_messages
WHERE id_transaction IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_transaction ORDER BY publish_time DESC, message_id DESC) = 1
