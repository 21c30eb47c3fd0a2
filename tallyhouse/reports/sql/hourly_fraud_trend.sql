WITH grid AS (
    SELECT step, unnest(['CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER']) AS type
    FROM generate_series(1, 744) steps (step)
), counts AS (
    SELECT step, type AS payment_type, count(r.step) AS n_rows, count(*) FILTER (isFraud = 1) AS n_fraud
    FROM grid LEFT JOIN raw_transactions r USING (step, type)
    GROUP BY ALL
)
SELECT *, sum(n_fraud) OVER last_day / nullif(sum(n_rows) OVER last_day, 0) AS fraud_rate_24h
FROM counts
WINDOW last_day AS (PARTITION BY payment_type ORDER BY step RANGE 23 PRECEDING)
