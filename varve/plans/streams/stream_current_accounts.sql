SELECT account_id, first_name, last_name, address, email, mobile, start_time, load_timestamp
FROM account_records
WHERE account_id IS NOT NULL AND start_time IS NOT NULL
QUALIFY delete_flag IS NOT TRUE AND row_number() OVER (
    PARTITION BY account_id
    ORDER BY start_time DESC NULLS LAST, load_timestamp DESC NULLS LAST, first_name DESC NULLS LAST,
        last_name DESC NULLS LAST, address DESC NULLS LAST, email DESC NULLS LAST,
        mobile DESC NULLS LAST, end_time DESC NULLS LAST, delete_flag DESC NULLS LAST
) = 1
