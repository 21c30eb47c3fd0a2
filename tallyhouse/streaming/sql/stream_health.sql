-- uses: staged_messages
WITH messages AS (
    SELECT message_id, publish_time, count(*) AS n_deliveries FROM topic_messages GROUP BY ALL
), faults AS (
    SELECT message_id,
           list_count([UNPACK(COLUMNS(* EXCLUDE (amount, message_id, publish_time))::VARCHAR)]) < 12
               AS has_null,
           payment_type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER') AS bad_type,
           publish_time > date_transaction + INTERVAL 60 SECOND AS delayed
    FROM staged_messages
)
SELECT date_trunc('hour', publish_time) AS publish_hour,
       sum(n_deliveries)::BIGINT AS n_deliveries,
       count(*) AS n_messages,
       count(*) FILTER (faults.message_id IS NULL) AS n_invalid,
       count(*) FILTER (has_null) AS n_with_nulls,
       count(*) FILTER (bad_type) AS n_bad_type,
       count(*) FILTER (delayed) AS n_delayed
FROM messages LEFT JOIN faults USING (message_id)
GROUP BY ALL
