WITH batch AS (
    SELECT * FROM raw_transactions WHERE load_timestamp::DATE = DATE '2024-11-04'
), fates AS (
    SELECT account_id, transaction_date, amount, true AS was_there,
           NOT EXISTS (SELECT 1 FROM batch WHERE batch.transaction_id = t.transaction_id) AS is_there
    FROM lake_transactions t
    UNION ALL SELECT account_id, transaction_date::DATE, amount, false, true FROM batch
)
SELECT account_id, transaction_date,
       count(*) FILTER (was_there) AS old_row_count,
       coalesce(sum(amount) FILTER (was_there), 0)::DECIMAL(28, 2) AS old_total_amount,
       count(*) FILTER (is_there) AS row_count,
       coalesce(sum(amount) FILTER (is_there), 0)::DECIMAL(28, 2) AS total_amount
FROM fates
GROUP BY account_id, transaction_date
HAVING bool_or(was_there <> is_there)
