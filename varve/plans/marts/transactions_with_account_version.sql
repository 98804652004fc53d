WITH staged AS (
    SELECT transaction_id, account_id, transaction_date::DATE AS transaction_date, amount, transaction_type,
           description, start_time::DATE AS start_time
    FROM raw_transactions
    WHERE load_timestamp IS NOT NULL
    QUALIFY transaction_id IS NULL OR rank() OVER (PARTITION BY transaction_id ORDER BY load_timestamp::DATE DESC) = 1
), versions AS (
    SELECT *
    FROM (SELECT DISTINCT account_id, first_name, last_name, address, email, mobile, start_date FROM raw_accounts)
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY account_id, start_date) = 1
), history AS (
    SELECT *, coalesce(lead(start_date) OVER (PARTITION BY account_id ORDER BY start_date) - 1, DATE '9999-12-31')
              AS valid_to
    FROM versions
)
SELECT transaction_id, t.account_id, transaction_date, amount, transaction_type, start_date AS valid_from,
       last_name, address, email
FROM staged t LEFT JOIN history h ON h.account_id = t.account_id AND transaction_date BETWEEN start_date AND valid_to
