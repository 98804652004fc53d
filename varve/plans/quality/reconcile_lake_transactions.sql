WITH staged AS (
    SELECT transaction_id, account_id, transaction_date::DATE AS transaction_date, amount, transaction_type,
           description, start_time::DATE AS start_time
    FROM raw_transactions
    WHERE load_timestamp IS NOT NULL
    QUALIFY transaction_id IS NULL OR rank() OVER (PARTITION BY transaction_id ORDER BY load_timestamp::DATE DESC) = 1
), differing AS (
    (SELECT * FROM staged EXCEPT ALL SELECT * FROM lake_transactions)
    UNION ALL (SELECT * FROM lake_transactions EXCEPT ALL SELECT * FROM staged)
), counts AS (
    SELECT transaction_id, coalesce(s.row_count, 0) AS source_rows, coalesce(l.row_count, 0) AS lake_rows
    FROM (SELECT transaction_id, count(*) AS row_count FROM staged GROUP BY ALL) s
    FULL JOIN (SELECT transaction_id, count(*) AS row_count FROM lake_transactions GROUP BY ALL) l USING (transaction_id)
)
SELECT *, CASE WHEN lake_rows = 0 THEN 'source_only' WHEN source_rows = 0 THEN 'lake_only'
               WHEN transaction_id IN (SELECT transaction_id FROM differing) THEN 'differs' ELSE 'equal' END AS outcome
FROM counts WHERE transaction_id IS NOT NULL
