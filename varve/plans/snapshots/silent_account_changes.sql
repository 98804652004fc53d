WITH daily AS (
    SELECT *, load_timestamp::DATE AS load_date FROM account_extracts
    WHERE account_id IS NOT NULL AND load_timestamp IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, load_timestamp::DATE
        ORDER BY start_date DESC NULLS LAST, load_timestamp DESC NULLS LAST, first_name DESC NULLS LAST,
            last_name DESC NULLS LAST, address DESC NULLS LAST, email DESC NULLS LAST,
            mobile DESC NULLS LAST, end_date DESC NULLS LAST
    ) = 1
)
SELECT n.account_id, n.load_date, o.load_date AS previous_date, n.start_date,
       concat_ws(',',
           CASE WHEN n.first_name IS DISTINCT FROM o.first_name THEN 'first_name' END,
           CASE WHEN n.last_name IS DISTINCT FROM o.last_name THEN 'last_name' END,
           CASE WHEN n.address IS DISTINCT FROM o.address THEN 'address' END,
           CASE WHEN n.email IS DISTINCT FROM o.email THEN 'email' END,
           CASE WHEN n.mobile IS DISTINCT FROM o.mobile THEN 'mobile' END
       ) AS changed_fields
FROM daily n ASOF JOIN daily o ON o.account_id = n.account_id AND n.load_date > o.load_date
WHERE n.start_date = o.start_date AND changed_fields <> ''
