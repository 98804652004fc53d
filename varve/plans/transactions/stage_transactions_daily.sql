WITH batch AS (
    SELECT * FROM raw_transactions WHERE load_timestamp::DATE = DATE '2024-11-04'
), target AS (
    SELECT * FROM raw_transactions WHERE load_timestamp IS NULL OR load_timestamp < TIMESTAMP '2024-11-04'
)
SELECT transaction_id, account_id, transaction_date::DATE AS transaction_date, amount, transaction_type,
       description, start_time::DATE AS start_time
FROM (SELECT * FROM target ANTI JOIN batch USING (transaction_id) UNION ALL SELECT * FROM batch)
