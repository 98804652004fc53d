SELECT date_trunc('hour', load_timestamp) AS load_hour, count(*) AS row_count,
       count(*) - count(transaction_id) AS null_id_rows,
       count(*) FILTER (transaction_type IS NULL OR transaction_type NOT IN ('credit', 'debit')) AS bad_type_rows,
       count(*) FILTER (delete_flag) AS deleted_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM raw_transactions
GROUP BY load_hour
