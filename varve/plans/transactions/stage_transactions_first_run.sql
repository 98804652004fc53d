SELECT transaction_id, account_id, transaction_date::DATE AS transaction_date, amount, transaction_type,
       description, start_time::DATE AS start_time
FROM raw_transactions
