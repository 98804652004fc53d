WITH updates AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS variants
    FROM (SELECT DISTINCT transaction_id, amount, transaction_type, description FROM raw_transactions)
)
SELECT t.* REPLACE (u.amount AS amount, u.transaction_type AS transaction_type, u.description AS description),
       'updated' AS outcome
FROM lake_transactions t JOIN updates u ON u.transaction_id = t.transaction_id AND u.variants = 1
UNION ALL
SELECT *, 'ambiguous' FROM lake_transactions t SEMI JOIN updates u ON u.transaction_id = t.transaction_id AND variants > 1
UNION ALL
SELECT *, 'unmatched' FROM lake_transactions ANTI JOIN updates USING (transaction_id)
