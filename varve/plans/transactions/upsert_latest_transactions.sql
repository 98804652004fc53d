WITH latest AS (
    SELECT * FROM raw_transactions
    WHERE transaction_id IS NOT NULL AND load_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY load_timestamp DESC NULLS LAST, account_id DESC NULLS LAST, transaction_date DESC NULLS LAST,
            amount DESC NULLS LAST, transaction_type DESC NULLS LAST, description DESC NULLS LAST,
            start_time DESC NULLS LAST, end_time DESC NULLS LAST, delete_flag DESC NULLS LAST
    ) = 1
)
SELECT * FROM lake_transactions ANTI JOIN latest USING (transaction_id)
UNION ALL
SELECT transaction_id, account_id, transaction_date::DATE AS transaction_date, amount, transaction_type,
       description, start_time::DATE AS start_time
FROM latest WHERE delete_flag IS NOT TRUE
