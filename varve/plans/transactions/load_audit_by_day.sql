WITH lives AS (
    SELECT transaction_id, amount, start_time::DATE AS partition_date, load_timestamp::DATE AS added_on,
           (SELECT min(later.load_timestamp::DATE) FROM raw_transactions later
            WHERE later.transaction_id = t.transaction_id
              AND later.load_timestamp::DATE > t.load_timestamp::DATE) AS deleted_on
    FROM raw_transactions t
    WHERE load_timestamp IS NOT NULL
)
SELECT load_date,
       count(*) FILTER (added_on = load_date) AS batch_rows,
       count(*) FILTER (added_on = load_date AND transaction_id IS NULL) AS null_id_rows,
       count(DISTINCT transaction_id) FILTER (added_on = load_date)
           - count(DISTINCT transaction_id) FILTER (deleted_on = load_date) AS new_ids,
       count(DISTINCT transaction_id) FILTER (deleted_on = load_date) AS replaced_ids,
       count(*) FILTER (deleted_on = load_date) AS rows_deleted,
       count(*) FILTER (deleted_on IS NULL OR deleted_on > load_date) AS rows_after,
       coalesce(sum(amount) FILTER (deleted_on IS NULL OR deleted_on > load_date), 0)::DECIMAL(28, 2) AS amount_after
FROM (SELECT DISTINCT added_on AS load_date FROM lives) JOIN lives ON added_on <= load_date
GROUP BY load_date
