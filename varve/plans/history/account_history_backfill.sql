WITH versions AS (
    SELECT *
    FROM (SELECT DISTINCT account_id, first_name, last_name, address, email, mobile, start_date FROM raw_accounts)
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY account_id, start_date) = 1
)
SELECT *, start_date AS valid_from,
       coalesce(lead(start_date) OVER (PARTITION BY account_id ORDER BY start_date) - 1, DATE '9999-12-31') AS valid_to,
       upper(md5(account_id::VARCHAR)) AS scd_id, 0 AS dlet_flag
FROM versions
