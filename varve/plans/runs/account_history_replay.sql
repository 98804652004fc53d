WITH logged AS (
    SELECT *,
           CASE WHEN try_cast(business_date AS DATE)::VARCHAR = business_date AND length(business_date) = 10
                THEN try_cast(business_date AS DATE) END AS batch_date
    FROM load_runs
), runs AS (
    SELECT *, row_number() OVER (ORDER BY run_id) AS run_no FROM logged
    WHERE job_name = 'history' AND batch_date IS NOT NULL
), batches AS (
    SELECT * FROM (
        SELECT DISTINCT account_id, first_name, last_name, address, email, mobile, start_date, run_id
        FROM raw_accounts JOIN runs ON start_date = batch_date
        WHERE account_id IS NOT NULL AND (load_timestamp IS NULL OR load_timestamp <= run_ts)
    )
    QUALIFY count(*) OVER (PARTITION BY account_id, run_id) = 1
)
SELECT account_id, first_name, last_name, address, email, mobile, start_date AS valid_from,
       coalesce(lead(start_date) OVER (PARTITION BY account_id ORDER BY start_date) - 1, DATE '9999-12-31') AS valid_to,
       run_id
FROM batches b
WHERE NOT EXISTS (
    SELECT 1 FROM batches earlier
    WHERE earlier.account_id = b.account_id AND earlier.run_id < b.run_id AND earlier.start_date >= b.start_date
)
