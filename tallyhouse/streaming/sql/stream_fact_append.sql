-- uses: staged_messages, dim_payment_type, dim_sender, dim_recipient
SELECT message_id, m.* EXCLUDE (message_id, publish_time), id_payment_type, id_sender, id_recipient,
       (id_payment_type + id_sender + id_recipient) IS NOT NULL AS resolved
FROM staged_messages m
LEFT JOIN dim_payment_type USING (payment_type)
LEFT JOIN dim_sender USING (name_sender)
LEFT JOIN dim_recipient USING (name_recipient)
WHERE payment_type IS NOT NULL AND name_sender IS NOT NULL AND name_recipient IS NOT NULL
