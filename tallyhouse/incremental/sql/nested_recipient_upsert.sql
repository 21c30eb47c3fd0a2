-- uses: fact_upsert
WITH entries AS (
    SELECT DISTINCT name_recipient, date_transaction, id_payment_type, id_sender, is_fraud, is_flagged_fraud,
           dense_rank() OVER (ORDER BY date_transaction NULLS FIRST, id_payment_type, id_sender,
                                       is_fraud NULLS FIRST, is_flagged_fraud NULLS FIRST) AS place
    FROM fact_upsert
    WHERE 'Fraud' IN (is_fraud, is_flagged_fraud)
)
SELECT name_recipient, list(COLUMNS(* EXCLUDE (name_recipient, place)) ORDER BY place)
FROM entries
GROUP BY name_recipient
