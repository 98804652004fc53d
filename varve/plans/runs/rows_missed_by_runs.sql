WITH logged AS (
    SELECT *,
           CASE WHEN try_cast(business_date AS DATE)::VARCHAR = business_date AND length(business_date) = 10
                THEN try_cast(business_date AS DATE) END AS batch_date
    FROM load_runs
), batched AS (
    SELECT 'transactions' AS job_name, load_timestamp::DATE AS batch_date, load_timestamp FROM raw_transactions
    UNION ALL SELECT 'history', start_date, load_timestamp FROM raw_accounts
    UNION ALL SELECT 'snapshot', load_timestamp::DATE, load_timestamp FROM account_extracts
), checked AS (
    SELECT job_name, batch_date,
           CASE WHEN batch_date IS NULL THEN 'no_date'
                WHEN NOT EXISTS (SELECT 1 FROM logged r WHERE r.job_name = b.job_name AND r.batch_date = b.batch_date)
                THEN 'no_run'
                WHEN load_timestamp IS NOT NULL AND NOT EXISTS (
                    SELECT 1 FROM logged r
                    WHERE r.job_name = b.job_name AND r.batch_date = b.batch_date AND r.run_ts >= b.load_timestamp
                ) THEN 'after_run' END AS reason
    FROM batched b
)
SELECT job_name, batch_date, any_value(reason) AS reason, count(reason) AS missed_rows, count(*) AS batch_rows
FROM checked
GROUP BY job_name, batch_date
HAVING missed_rows > 0
