-- The recipient mart with its arrays cut into pages of a thousand entries.
-- uses: nested_recipient
SELECT name_recipient, (start - 1) // 1000 + 1 AS page,
       date_transaction[start:start + 999] AS date_transaction,
       id_payment_type[start:start + 999] AS id_payment_type,
       id_sender[start:start + 999] AS id_sender,
       is_fraud[start:start + 999] AS is_fraud,
       is_flagged_fraud[start:start + 999] AS is_flagged_fraud
FROM (SELECT *, unnest(generate_series(1, len(id_sender), 1000)) AS start FROM nested_recipient)
