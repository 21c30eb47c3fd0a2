-- uses: decoded_deliveries
SELECT message_id, publish_time, reason, bad_field, octet_length(payload) AS n_bytes
FROM decoded_deliveries
WHERE reason IS NOT NULL
