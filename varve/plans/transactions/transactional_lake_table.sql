WITH first_batch AS (
    SELECT transaction_id, amount FROM raw_transactions WHERE load_timestamp::DATE = DATE '2024-11-03'
), second_batch AS (
    SELECT transaction_id, amount FROM raw_transactions WHERE load_timestamp::DATE = DATE '2024-11-04'
), corrections AS (
    SELECT * FROM (
        SELECT DISTINCT transaction_id, amount, transaction_type, description FROM raw_transactions
        WHERE load_timestamp >= TIMESTAMP '2024-11-05'
    )
    QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
), version_1 AS (
    SELECT transaction_id, amount FROM lake_transactions
), version_2 AS (
    SELECT * FROM version_1 ANTI JOIN first_batch USING (transaction_id) UNION ALL SELECT * FROM first_batch
), version_3 AS (
    SELECT * FROM version_2 ANTI JOIN second_batch USING (transaction_id) UNION ALL SELECT * FROM second_batch
), version_4 AS (
    SELECT CASE WHEN c.transaction_id IS NULL THEN t.amount ELSE c.amount END AS amount
    FROM version_3 t LEFT JOIN corrections c ON c.transaction_id = t.transaction_id
)
SELECT 1 AS version, 'initial load' AS operation, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM version_1
UNION ALL SELECT 2, 'daily load 2024-11-03', count(*), coalesce(sum(amount), 0)::DECIMAL(28, 2) FROM version_2
UNION ALL SELECT 3, 'daily load 2024-11-04', count(*), coalesce(sum(amount), 0)::DECIMAL(28, 2) FROM version_3
UNION ALL SELECT 4, 'merge corrections', count(*), coalesce(sum(amount), 0)::DECIMAL(28, 2) FROM version_4
