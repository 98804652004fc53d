WITH logged AS (
    SELECT *,
           CASE WHEN try_cast(business_date AS DATE)::VARCHAR = business_date AND length(business_date) = 10
                THEN try_cast(business_date AS DATE) END AS batch_date
    FROM load_runs
), runs AS (
    SELECT *, row_number() OVER (ORDER BY run_id) AS run_no FROM logged
    WHERE job_name = 'transactions' AND batch_date IS NOT NULL
), written AS (
    SELECT t.*, r.run_id FROM raw_transactions t
    JOIN runs r ON (r.run_no = 1 OR r.full_refresh OR t.load_timestamp::DATE = r.batch_date)
               AND (t.load_timestamp IS NULL OR t.load_timestamp <= r.run_ts)
)
SELECT transaction_id, account_id, transaction_date::DATE AS transaction_date, amount, transaction_type,
       description, start_time::DATE AS start_time, run_id
FROM written w
WHERE NOT EXISTS (SELECT 1 FROM runs later WHERE later.full_refresh AND later.run_id > w.run_id)
  AND NOT EXISTS (SELECT 1 FROM written later WHERE later.transaction_id = w.transaction_id AND later.run_id > w.run_id)
