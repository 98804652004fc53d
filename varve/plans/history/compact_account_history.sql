WITH versions AS (
    SELECT *
    FROM (SELECT DISTINCT account_id, first_name, last_name, address, email, mobile, start_date FROM raw_accounts)
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY account_id, start_date) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY start_date)
            - row_number() OVER (PARTITION BY account_id, first_name, last_name, address, email, mobile ORDER BY start_date)
              AS island
    FROM versions
), stretches AS (
    SELECT account_id, first_name, last_name, address, email, mobile, min(start_date) AS start_date, count(*) AS version_count
    FROM numbered
    GROUP BY account_id, first_name, last_name, address, email, mobile, island
)
SELECT account_id, first_name, last_name, address, email, mobile, start_date AS valid_from,
       coalesce(lead(start_date) OVER (PARTITION BY account_id ORDER BY start_date) - 1, DATE '9999-12-31') AS valid_to,
       version_count
FROM stretches
