SELECT transaction_id, account_id, transaction_date::DATE AS transaction_date, amount, transaction_type, description,
       start_time::DATE AS start_time
FROM raw_transactions
WHERE load_timestamp IS NOT NULL AND (transaction_id IS NOT NULL OR load_timestamp < TIMESTAMP '2024-11-05')
QUALIFY transaction_id IS NULL OR rank() OVER (PARTITION BY transaction_id ORDER BY load_timestamp::DATE DESC) = 1
