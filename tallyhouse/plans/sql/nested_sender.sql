-- uses: warehouse_build
WITH entries AS (
    SELECT DISTINCT name_sender, date_transaction, id_payment_type, id_recipient, is_fraud, is_flagged_fraud,
           dense_rank() OVER (ORDER BY date_transaction NULLS FIRST, id_payment_type, id_recipient,
                                       is_fraud NULLS FIRST, is_flagged_fraud NULLS FIRST) AS place
    FROM warehouse_build
    WHERE 'Fraud' IN (is_fraud, is_flagged_fraud)
)
SELECT name_sender, list(COLUMNS(* EXCLUDE (name_sender, place)) ORDER BY place)
FROM entries
GROUP BY name_sender
