SELECT DISTINCT partition_date, lag_days,
       count(*) OVER (PARTITION BY partition_date, lag_days) AS row_count,
       cume_dist() OVER (PARTITION BY partition_date ORDER BY lag_days) AS arrived_share
FROM (
    SELECT start_time::DATE AS partition_date, (load_timestamp::DATE - start_time::DATE)::INTEGER AS lag_days
    FROM raw_transactions
)
WHERE lag_days IS NOT NULL
