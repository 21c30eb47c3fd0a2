SELECT row_number() OVER (ORDER BY nameOrig NULLS FIRST) AS id_sender, nameOrig AS name_sender
FROM raw_transactions
GROUP BY nameOrig
