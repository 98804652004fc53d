WITH staged AS (
    SELECT transaction_id, account_id, transaction_date::DATE AS transaction_date, amount, transaction_type,
           description, start_time::DATE AS start_time
    FROM raw_transactions
    WHERE load_timestamp IS NOT NULL
    QUALIFY transaction_id IS NULL OR rank() OVER (PARTITION BY transaction_id ORDER BY load_timestamp::DATE DESC) = 1
), present AS (
    SELECT DISTINCT account_id, load_timestamp::DATE AS load_date FROM account_extracts
), dated AS (
    SELECT transaction_id, account_id, transaction_date, amount,
           (SELECT max(load_date) FROM (SELECT DISTINCT load_date FROM present) WHERE load_date <= transaction_date)
               AS extract_date
    FROM staged WHERE account_id IS NOT NULL
)
SELECT *, (SELECT max(load_date) FROM present p WHERE p.account_id = t.account_id AND load_date < extract_date)
          AS last_seen_date
FROM dated t
WHERE extract_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM present p WHERE p.account_id = t.account_id AND load_date = extract_date)
