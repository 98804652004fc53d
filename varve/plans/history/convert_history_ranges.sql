SELECT account_id, first_name, last_name, address, email, mobile, md5(account_id || '|' || start_date) AS scd_id,
       start_date::TIMESTAMP AS updated_at, start_date::TIMESTAMP AS valid_from,
       CASE WHEN end_date <> DATE '9999-12-31' THEN (end_date + 1)::TIMESTAMP END AS valid_to
FROM (SELECT DISTINCT * FROM lake_accounts)
WHERE account_id IS NOT NULL AND end_date >= start_date
QUALIFY count(*) OVER (PARTITION BY account_id, start_date) = 1
