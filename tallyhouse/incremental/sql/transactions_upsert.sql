-- uses: load_winners
SELECT *, NULL::DATE AS load_date FROM raw_transactions ANTI JOIN load_winners USING (transactionID)
UNION ALL
SELECT * FROM load_winners
