WITH versions AS (
    SELECT *
    FROM (SELECT DISTINCT account_id, first_name, last_name, address, email, mobile, start_date FROM raw_accounts)
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY account_id, start_date) = 1
), history AS (
    SELECT account_id, first_name, last_name, address, email, mobile, start_date AS valid_from,
           coalesce(lead(start_date) OVER (PARTITION BY account_id ORDER BY start_date) - 1, DATE '9999-12-31')
               AS valid_to
    FROM versions
)
SELECT DATE '2024-10-13' AS as_of_date, * FROM history WHERE DATE '2024-10-13' BETWEEN valid_from AND valid_to
UNION ALL
SELECT DATE '9999-12-31', * FROM history WHERE valid_to = DATE '9999-12-31'
