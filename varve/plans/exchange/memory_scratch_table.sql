SELECT CASE WHEN grouping(transaction_type) = 1 THEN 'batch' ELSE 'type' END AS grain, transaction_type,
       count(*) AS row_count, count(DISTINCT account_id) AS account_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM raw_transactions WHERE load_timestamp::DATE = DATE '2024-11-04'
GROUP BY ROLLUP (transaction_type)
