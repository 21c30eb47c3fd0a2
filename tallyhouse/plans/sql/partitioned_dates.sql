-- uses: warehouse_build
SELECT *, CAST(date_transaction AS DATE) AS p_day FROM warehouse_build
