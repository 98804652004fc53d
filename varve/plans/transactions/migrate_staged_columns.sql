SELECT transaction_id, account_id, transaction_date, amount::DECIMAL(20, 4) AS amount, transaction_type,
       start_time::DATE AS start_time, end_time, delete_flag, load_timestamp
FROM raw_transactions
QUALIFY transaction_id IS NULL
    OR rank() OVER (PARTITION BY transaction_id ORDER BY greatest(load_timestamp::DATE, DATE '2024-11-03') DESC) = 1
