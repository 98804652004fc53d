WITH edits AS (
    SELECT * FROM account_records
    WHERE account_id IS NOT NULL AND start_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, start_time
        ORDER BY load_timestamp NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
            address NULLS FIRST, email NULLS FIRST, mobile NULLS FIRST,
            end_time NULLS FIRST, delete_flag NULLS FIRST
    ) = 1
)
SELECT account_id, first_name, last_name, address, email, mobile, start_time AS valid_from,
       lead(start_time) OVER (PARTITION BY account_id ORDER BY start_time) AS valid_to,
       md5(account_id || '|' || strftime(start_time, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id
FROM edits
QUALIFY delete_flag IS NOT TRUE
