WITH daily AS (
    SELECT *, load_timestamp::DATE AS load_date FROM account_extracts
    WHERE account_id IS NOT NULL AND load_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, load_timestamp::DATE
        ORDER BY start_date DESC NULLS LAST, load_timestamp DESC NULLS LAST, first_name DESC NULLS LAST,
            last_name DESC NULLS LAST, address DESC NULLS LAST, email DESC NULLS LAST,
            mobile DESC NULLS LAST, end_date DESC NULLS LAST
    ) = 1
), first_run AS (
    SELECT * FROM daily WHERE load_date = DATE '2024-11-03' AND start_date IS NOT NULL
), second_run AS (
    SELECT * FROM daily WHERE load_date = DATE '2024-11-04'
), versions AS (
    SELECT f.*, CASE WHEN s.account_id IS NULL THEN TIMESTAMP '2024-11-04 23:00:00'
                     WHEN s.start_date > f.start_date THEN s.start_date::TIMESTAMP END AS valid_to
    FROM first_run f LEFT JOIN second_run s ON s.account_id = f.account_id
    UNION ALL
    SELECT s.*, NULL FROM second_run s
    ANTI JOIN first_run f ON f.account_id = s.account_id AND f.start_date >= s.start_date
    WHERE s.start_date IS NOT NULL
)
SELECT * EXCLUDE (load_date, valid_to), md5(account_id || '|' || start_date) AS scd_id,
       start_date::TIMESTAMP AS updated_at, start_date::TIMESTAMP AS valid_from, valid_to
FROM versions
