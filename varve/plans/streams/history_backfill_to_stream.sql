WITH feed AS (
    SELECT *, start_date < DATE '2024-10-14' AND coalesce(load_timestamp < TIMESTAMP '2024-10-14', true) AS was_seen
    FROM raw_accounts WHERE account_id IS NOT NULL AND start_date IS NOT NULL
), stored AS (
    SELECT *
    FROM (
        SELECT DISTINCT account_id, first_name, last_name, address, email, mobile, start_date FROM feed WHERE was_seen
    )
    QUALIFY count(*) OVER (PARTITION BY account_id, start_date) = 1
), streamed AS (
    SELECT account_id, first_name, last_name, address, email, mobile, start_date
    FROM feed ANTI JOIN stored USING (account_id, start_date)
    WHERE NOT was_seen
    QUALIFY row_number() OVER (
        PARTITION BY account_id, start_date
        ORDER BY load_timestamp NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
            address NULLS FIRST, email NULLS FIRST, mobile NULLS FIRST
    ) = 1
)
SELECT *, start_date AS valid_from,
       coalesce(lead(start_date) OVER (PARTITION BY account_id ORDER BY start_date) - 1, DATE '9999-12-31') AS valid_to,
       upper(md5(account_id::VARCHAR)) AS scd_id, 0 AS dlet_flag
FROM (FROM stored UNION ALL FROM streamed)
