WITH kept AS (
    SELECT * FROM lake_accounts
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, start_date
        ORDER BY end_date DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
            address DESC NULLS LAST, email DESC NULLS LAST, mobile DESC NULLS LAST
    ) = 1
), repaired AS (
    SELECT *, coalesce(
                  lead(start_date) OVER (PARTITION BY account_id ORDER BY start_date) - 1,
                  CASE WHEN end_date >= start_date THEN end_date ELSE DATE '9999-12-31' END
              ) AS new_end
    FROM kept
)
SELECT * EXCLUDE (end_date, new_end), new_end AS end_date, new_end IS DISTINCT FROM repaired.end_date AS end_changed
FROM repaired
