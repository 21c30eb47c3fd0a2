-- The population stability index of four binned features in each later week, against week 1.
WITH binned AS (
    SELECT (step - 1) // 168 + 1 AS week,
           unnest(['payment_type', 'amount', 'sender_balance', 'hour_of_day']) AS feature,
           coalesce(unnest([
               list_position(['CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER'], type),
               CASE WHEN isfinite(amount) AND amount > 0 THEN floor(ln(1 + amount)) END,
               CASE WHEN isfinite(oldbalanceOrg) AND oldbalanceOrg > 0
                    THEN floor(ln(1 + oldbalanceOrg)) END,
               hour("timestamp")]), -1) AS bin
    FROM raw_transactions
    WHERE step BETWEEN 1 AND 744
), counts AS (
    SELECT later, feature, bin,
           count(*) FILTER (week = later) AS n_rows, count(*) FILTER (week = 1) AS n_first
    FROM (SELECT *, unnest(range(2, 6)) AS later FROM binned)
    GROUP BY ALL
), shares AS (
    SELECT *, (n_rows + 0.5) / sum(n_rows + 0.5) OVER histogram AS share,
           (n_first + 0.5) / sum(n_first + 0.5) OVER histogram AS first_share
    FROM counts
    WINDOW histogram AS (PARTITION BY later, feature)
)
SELECT later AS week, feature, CAST(sum(n_rows) AS BIGINT) AS n_rows,
       sum((share - first_share) * ln(share / first_share)) AS stability_index
FROM shares
GROUP BY ALL
HAVING sum(n_rows) > 0
