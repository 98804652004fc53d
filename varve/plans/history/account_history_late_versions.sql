WITH versions AS (
    SELECT * FROM (
        SELECT DISTINCT account_id, first_name, last_name, address, email, mobile, start_date,
               coalesce(load_timestamp >= TIMESTAMP '2024-11-04', false) AS is_new
        FROM raw_accounts WHERE account_id IS NOT NULL AND start_date IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY is_new, account_id, start_date) = 1
), old_ends AS (
    SELECT account_id, start_date,
           coalesce(lead(start_date) OVER (PARTITION BY account_id ORDER BY start_date) - 1, DATE '9999-12-31')
               AS old_valid_to
    FROM versions WHERE NOT is_new
), merged AS (
    SELECT *,
           coalesce(lead(start_date) OVER (PARTITION BY account_id ORDER BY start_date) - 1, DATE '9999-12-31')
               AS valid_to
    FROM (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY account_id, start_date ORDER BY is_new) = 1)
)
SELECT account_id, first_name, last_name, address, email, mobile, start_date AS valid_from, valid_to, old_valid_to,
       CASE WHEN is_new THEN 'inserted' ELSE 'shortened' END AS change_kind
FROM merged LEFT JOIN old_ends USING (account_id, start_date)
WHERE is_new OR valid_to <> old_valid_to
