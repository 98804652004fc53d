WITH versions AS (
    SELECT *
    FROM (SELECT DISTINCT account_id, first_name, last_name, address, email, mobile, start_date FROM raw_accounts)
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY account_id, start_date) = 1
), cells AS (
    SELECT * FROM versions
    UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (first_name, last_name, address, email, mobile))
), turning_points AS (
    SELECT * FROM cells
    WINDOW field AS (PARTITION BY account_id, field_name ORDER BY start_date)
    QUALIFY row_number() OVER field = 1 OR new_value IS DISTINCT FROM lag(new_value) OVER field
)
SELECT account_id, start_date AS change_date, field_name, lag(new_value) OVER field AS old_value, new_value,
       (start_date - lag(start_date) OVER field)::INTEGER AS days_held
FROM turning_points
WINDOW field AS (PARTITION BY account_id, field_name ORDER BY start_date)
QUALIFY days_held IS NOT NULL
