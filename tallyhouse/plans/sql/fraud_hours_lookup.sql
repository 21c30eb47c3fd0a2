-- uses: warehouse_build
SELECT *
FROM warehouse_build
WHERE is_fraud = 'Fraud'
  AND date_transaction >= TIMESTAMP '2023-07-14 18:00:00'
  AND date_transaction < TIMESTAMP '2023-07-21 06:00:00'
