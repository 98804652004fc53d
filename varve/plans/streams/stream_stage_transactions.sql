SELECT transaction_id, account_id, transaction_date::DATE AS transaction_date, amount, transaction_type,
       description, start_time::DATE AS start_time, load_timestamp::DATE AS load_date
FROM raw_transactions
WHERE transaction_id IS NOT NULL AND load_timestamp IS NOT NULL
QUALIFY rank() OVER (PARTITION BY transaction_id ORDER BY load_date DESC) = 1
