WITH batch AS (
    SELECT * FROM raw_transactions WHERE load_timestamp::DATE = DATE '2024-11-04'
), versions AS (
    SELECT *
    FROM (SELECT DISTINCT account_id, first_name, last_name, address, email, mobile, start_date FROM raw_accounts)
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY account_id, start_date) = 1
), extracted AS (
    SELECT account_id,
           max(start_date) FILTER (load_timestamp::DATE = DATE '2024-11-03') AS first_date,
           max(start_date) FILTER (load_timestamp::DATE = DATE '2024-11-04') AS second_date,
           count(*) FILTER (load_timestamp::DATE = DATE '2024-11-04') = 0 AS is_missing
    FROM account_extracts WHERE account_id IS NOT NULL
    GROUP BY account_id
), effects(job_name, business_date, rows_added, rows_ended) AS (
    SELECT 'transactions', DATE '2024-11-03', count(*), 0 FROM raw_transactions
    UNION ALL
    SELECT 'transactions', DATE '2024-11-04', (SELECT count(*) FROM batch), count(*)
    FROM raw_transactions SEMI JOIN batch USING (transaction_id)
    UNION ALL
    SELECT 'history', DATE '2024-11-03', count(*), 0 FROM versions WHERE start_date = DATE '2024-11-03'
    UNION ALL
    SELECT 'history', DATE '2024-11-04', count(*) FILTER (start_date = DATE '2024-11-04'),
           count(*) - count(DISTINCT account_id)
    FROM versions WHERE start_date IN (DATE '2024-11-03', DATE '2024-11-04')
    UNION ALL
    SELECT 'snapshot', DATE '2024-11-03', count(first_date), 0 FROM extracted
    UNION ALL
    SELECT 'snapshot', DATE '2024-11-04', count(second_date) FILTER (first_date IS NULL OR second_date > first_date),
           count(first_date) FILTER (is_missing OR second_date > first_date)
    FROM extracted
)
SELECT *, (sum(rows_added - CASE WHEN job_name = 'transactions' THEN rows_ended ELSE 0 END)
           OVER (PARTITION BY job_name ORDER BY business_date))::BIGINT AS target_rows
FROM effects
