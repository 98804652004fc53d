WITH versions AS (
    SELECT * FROM raw_transactions
    WHERE transaction_id IS NOT NULL AND load_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, load_timestamp
        ORDER BY account_id DESC NULLS LAST, transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
            transaction_type DESC NULLS LAST, description DESC NULLS LAST, start_time DESC NULLS LAST,
            end_time DESC NULLS LAST, delete_flag DESC NULLS LAST
    ) = 1
)
SELECT transaction_id, (row_number() OVER in_order)::INTEGER AS version_no, account_id, amount, transaction_type,
       delete_flag, load_timestamp AS valid_from, lead(load_timestamp) OVER in_order AS valid_to,
       amount::DECIMAL(27, 2) - lag(amount) OVER in_order AS amount_change
FROM versions
WINDOW in_order AS (PARTITION BY transaction_id ORDER BY load_timestamp)
