-- uses: staging_transactions
SELECT (payment_type = 'TRANSFER' AND isfinite(amount) AND amount > 200000) IS TRUE AS over_limit,
       is_flagged_fraud, is_fraud, count(*) AS n_rows,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM staging_transactions
GROUP BY ALL
