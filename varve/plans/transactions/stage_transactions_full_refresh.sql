SELECT start_time, count(*) FILTER (is_old) AS rows_before, count(*) FILTER (NOT is_old) AS rows_after,
       coalesce(sum(amount) FILTER (is_old), 0)::DECIMAL(28, 2) AS amount_before,
       coalesce(sum(amount) FILTER (NOT is_old), 0)::DECIMAL(28, 2) AS amount_after
FROM (
    SELECT start_time, amount, true AS is_old FROM lake_transactions
    UNION ALL SELECT start_time::DATE, amount, false FROM raw_transactions
)
GROUP BY start_time
