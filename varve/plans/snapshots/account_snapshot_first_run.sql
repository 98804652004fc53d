WITH daily AS (
    SELECT *, load_timestamp::DATE AS load_date FROM account_extracts
    WHERE account_id IS NOT NULL AND load_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, load_timestamp::DATE
        ORDER BY start_date DESC NULLS LAST, load_timestamp DESC NULLS LAST, first_name DESC NULLS LAST,
            last_name DESC NULLS LAST, address DESC NULLS LAST, email DESC NULLS LAST,
            mobile DESC NULLS LAST, end_date DESC NULLS LAST
    ) = 1
)
SELECT * EXCLUDE (load_date), md5(account_id || '|' || start_date) AS scd_id,
       start_date::TIMESTAMP AS updated_at, start_date::TIMESTAMP AS valid_from, NULL::TIMESTAMP AS valid_to
FROM daily WHERE load_date = DATE '2024-11-04' AND start_date IS NOT NULL
