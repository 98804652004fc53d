WITH extracted AS (
    SELECT load_timestamp::DATE AS load_date, account_id, max(start_date) AS extract_start_date FROM account_extracts
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL AND load_timestamp IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT max(start_date) FROM raw_accounts a WHERE a.account_id = e.account_id AND start_date <= load_date)
              AS history_start_date
    FROM extracted e
)
SELECT *, CASE WHEN history_start_date IS NULL THEN 'no_history'
               WHEN history_start_date < extract_start_date THEN 'history_behind' ELSE 'extract_behind' END AS outcome
FROM compared WHERE history_start_date IS DISTINCT FROM extract_start_date
