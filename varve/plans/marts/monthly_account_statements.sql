WITH staged AS (
    SELECT transaction_id, account_id, transaction_date::DATE AS transaction_date, amount, transaction_type,
           description, start_time::DATE AS start_time
    FROM raw_transactions
    WHERE load_timestamp IS NOT NULL
    QUALIFY transaction_id IS NULL OR rank() OVER (PARTITION BY transaction_id ORDER BY load_timestamp::DATE DESC) = 1
), versions AS (
    SELECT *
    FROM (SELECT DISTINCT account_id, first_name, last_name, address, email, mobile, start_date FROM raw_accounts)
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY account_id, start_date) = 1
), turnover AS (
    SELECT account_id, date_trunc('month', transaction_date)::DATE AS month_start, count(*) AS row_count,
           coalesce(sum(amount) FILTER (transaction_type = 'credit'), 0)::DECIMAL(28, 2) AS credits,
           coalesce(sum(amount) FILTER (transaction_type = 'debit'), 0)::DECIMAL(28, 2) AS debits,
           count(*) FILTER (transaction_type IS NULL OR transaction_type NOT IN ('credit', 'debit')) AS untyped_rows
    FROM staged WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT t.*, v.first_name, v.last_name, v.address
FROM turnover t LEFT JOIN versions v ON v.account_id = t.account_id AND v.start_date <= last_day(t.month_start)
QUALIFY row_number() OVER (PARTITION BY t.account_id, t.month_start ORDER BY v.start_date DESC) = 1
