WITH logged AS (
    SELECT *,
           CASE WHEN try_cast(business_date AS DATE)::VARCHAR = business_date AND length(business_date) = 10
                THEN try_cast(business_date AS DATE) END AS batch_date
    FROM load_runs
), batched AS (
    SELECT 'transactions' AS job_name, load_timestamp::DATE AS batch_date, load_timestamp FROM raw_transactions
    UNION ALL SELECT 'history', start_date, load_timestamp FROM raw_accounts
    UNION ALL SELECT 'snapshot', load_timestamp::DATE, load_timestamp FROM account_extracts
)
SELECT run_id, job_name, batch_date AS business_date,
       CASE WHEN job_name NOT IN ('transactions', 'history', 'snapshot') THEN 'unknown_job'
            WHEN batch_date IS NULL THEN 'bad_date'
            WHEN row_number() OVER (PARTITION BY job_name, batch_date ORDER BY run_id) > 1 THEN 'rerun'
            ELSE 'ok' END AS run_status,
       CASE WHEN run_status IN ('ok', 'rerun') THEN (
           SELECT count(*) FROM batched b
           WHERE b.job_name = r.job_name AND b.batch_date = r.batch_date
             AND (b.load_timestamp IS NULL OR b.load_timestamp <= r.run_ts)
       ) END AS batch_rows
FROM logged r
