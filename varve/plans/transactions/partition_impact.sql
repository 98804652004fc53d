WITH lives AS (
    SELECT transaction_id, amount, start_time::DATE AS partition_date, load_timestamp::DATE AS added_on,
           (SELECT min(later.load_timestamp::DATE) FROM raw_transactions later
            WHERE later.transaction_id = t.transaction_id
              AND later.load_timestamp::DATE > t.load_timestamp::DATE) AS deleted_on
    FROM raw_transactions t
    WHERE load_timestamp IS NOT NULL
), touched AS (
    SELECT added_on AS load_date, partition_date FROM lives
    UNION SELECT deleted_on, partition_date FROM lives WHERE deleted_on IS NOT NULL
)
SELECT load_date, touched.partition_date,
       count(*) FILTER (added_on = load_date) AS rows_added,
       count(*) FILTER (deleted_on = load_date) AS rows_deleted,
       count(*) FILTER (deleted_on IS NULL OR deleted_on > load_date) AS rows_after,
       rows_after = 0 AS emptied
FROM touched JOIN lives ON lives.partition_date IS NOT DISTINCT FROM touched.partition_date AND added_on <= load_date
GROUP BY load_date, touched.partition_date
