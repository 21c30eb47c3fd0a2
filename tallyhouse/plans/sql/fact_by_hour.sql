-- The rows of both marts that are partitioned by hour.
-- uses: warehouse_build
SELECT *, date_trunc('hour', date_transaction) AS p_hour FROM warehouse_build
