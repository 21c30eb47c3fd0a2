SELECT row_number() OVER (ORDER BY nameDest NULLS FIRST) AS id_recipient, nameDest AS name_recipient
FROM raw_transactions
GROUP BY nameDest
