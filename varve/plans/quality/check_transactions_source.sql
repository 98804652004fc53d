WITH counted AS (
    SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) AS id_rows,
           count(transaction_id) OVER (PARTITION BY transaction_id, load_timestamp::DATE) AS id_rows_in_day,
           EXISTS (SELECT 1 FROM raw_accounts a WHERE a.account_id = t.account_id) AS is_known
    FROM raw_transactions t
), totals AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (transaction_id IS NULL) AS null_id,
           count(*) FILTER (id_rows > 1) AS repeated_id,
           count(load_timestamp) FILTER (id_rows_in_day > 1) AS repeated_id_in_day,
           count(*) FILTER (account_id IS NULL) AS null_account,
           count(account_id) FILTER (NOT is_known) AS unknown_account,
           count(*) FILTER (transaction_type IS NULL OR transaction_type NOT IN ('credit', 'debit')) AS bad_type,
           count(*) FILTER (load_timestamp IS NULL) AS null_load_timestamp,
           count(*) FILTER (end_time < start_time) AS ends_before_start
    FROM counted
)
SELECT rule_name, violations, checked_rows
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_name VALUE violations)
