-- uses: staging_transactions
WITH cells AS (
    SELECT name, if(value = '-0.0' AND NOT is_text, '0.0', value) AS value, is_text
    FROM (SELECT *, regexp_matches(name, '^(payment|name|is)_') AS is_text
          FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_transactions)
          UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*))))
), counts AS (
    SELECT name, value, is_text, count(*) AS n FROM cells GROUP BY ALL
), names (name) AS (
    SELECT unnest(['id_transaction', 'step', 'date_transaction', 'payment_type', 'amount',
                   'name_sender', 'old_balance_sender', 'new_balance_sender', 'name_recipient',
                   'old_balance_recipient', 'new_balance_recipient', 'is_fraud', 'is_flagged_fraud'])
)
SELECT name AS column_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       count(value) AS n_distinct,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       max(length(value)) FILTER (is_text) AS max_length
FROM names LEFT JOIN counts USING (name)
GROUP BY name
