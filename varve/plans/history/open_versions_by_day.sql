WITH versions AS (
    SELECT *
    FROM (SELECT DISTINCT account_id, first_name, last_name, address, email, mobile, start_date FROM raw_accounts)
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY account_id, start_date) = 1
), marked AS (
    SELECT start_date, start_date = min(start_date) OVER (PARTITION BY account_id) AS is_first FROM versions
), calendar AS (
    SELECT unnest(generate_series(min(start_date), max(start_date), INTERVAL 1 DAY))::DATE AS calendar_date FROM versions
)
SELECT calendar_date,
       count(*) FILTER (start_date = calendar_date AND is_first) AS new_accounts,
       count(*) FILTER (start_date = calendar_date AND NOT is_first) AS changed_accounts,
       count(*) FILTER (is_first) AS accounts_in_force,
       count(*) AS history_rows
FROM calendar JOIN marked ON start_date <= calendar_date
GROUP BY calendar_date
