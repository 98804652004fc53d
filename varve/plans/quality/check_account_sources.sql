WITH totals AS (
    SELECT 'raw_accounts' AS source_name, count(*) AS checked_rows,
           count(*) - count(account_id) AS null_id, count(*) - count(start_date) AS null_start,
           count(*) - count(load_timestamp) AS null_load_timestamp,
           count(*) FILTER (end_date < start_date) AS ends_before_start,
           count(account_id) FILTER (copies > 1) AS repeated_key
    FROM (SELECT *, count(start_date) OVER (PARTITION BY account_id, start_date) AS copies
          FROM raw_accounts)
    UNION ALL
    SELECT 'account_extracts' AS source_name, count(*) AS checked_rows,
           count(*) - count(account_id) AS null_id, count(*) - count(start_date) AS null_start,
           count(*) - count(load_timestamp) AS null_load_timestamp,
           count(*) FILTER (end_date < start_date) AS ends_before_start,
           count(account_id) FILTER (copies > 1) AS repeated_key
    FROM (SELECT *, count(load_timestamp) OVER (PARTITION BY account_id, load_timestamp::DATE) AS copies
          FROM account_extracts)
    UNION ALL
    SELECT 'account_records' AS source_name, count(*) AS checked_rows,
           count(*) - count(account_id) AS null_id, count(*) - count(start_time) AS null_start,
           count(*) - count(load_timestamp) AS null_load_timestamp,
           count(*) FILTER (end_time < start_time) AS ends_before_start,
           count(account_id) FILTER (copies > 1) AS repeated_key
    FROM (SELECT *, count(start_time) OVER (PARTITION BY account_id, start_time) AS copies
          FROM account_records)
)
SELECT source_name, rule_name, violations, checked_rows
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (source_name, checked_rows)) INTO NAME rule_name VALUE violations)
