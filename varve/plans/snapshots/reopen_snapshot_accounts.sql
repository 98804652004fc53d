WITH judged AS (
    SELECT *,
           NOT EXISTS (
               FROM lake_snapshot other
               WHERE other.account_id = v.account_id AND (other.valid_to IS NULL OR other.start_date > v.start_date)
           ) AND EXISTS (
               FROM account_extracts e
               WHERE e.account_id = v.account_id AND e.start_date = v.start_date AND e.load_timestamp > v.valid_to
           ) AS reopened
    FROM lake_snapshot v
)
SELECT * EXCLUDE (valid_to, reopened),
       CASE WHEN NOT reopened THEN valid_to END AS valid_to, CASE WHEN reopened THEN judged.valid_to END AS old_valid_to
FROM judged
