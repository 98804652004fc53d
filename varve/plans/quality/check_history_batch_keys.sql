WITH batches AS (
    SELECT source_name, batch_date, account_id, count(*) AS row_count,
           count(DISTINCT (first_name, last_name, address, email, mobile, start_date)) AS variant_count
    FROM (
        SELECT 'raw_accounts' AS source_name, start_date AS batch_date, * FROM raw_accounts
        UNION ALL SELECT 'account_extracts', load_timestamp::DATE, * FROM account_extracts
    )
    GROUP BY source_name, batch_date, account_id
)
SELECT source_name, batch_date, account_id,
       CASE WHEN batch_date IS NULL THEN 'no_batch' WHEN account_id IS NULL THEN 'null_key'
            WHEN variant_count > 1 THEN 'conflict' WHEN row_count > 1 THEN 'repeated' END AS problem,
       row_count, variant_count
FROM batches WHERE problem IS NOT NULL
