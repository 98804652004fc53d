SELECT *, concat_ws(',',
    CASE WHEN transaction_id IS NULL THEN 'null_id' END,
    CASE WHEN load_timestamp IS NOT NULL
          AND count(transaction_id) OVER (PARTITION BY transaction_id, load_timestamp::DATE) > 1
         THEN 'repeated_id_in_day' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM raw_accounts a WHERE a.account_id = t.account_id) THEN 'unknown_account' END,
    CASE WHEN transaction_type IS NULL OR transaction_type NOT IN ('credit', 'debit') THEN 'bad_type' END,
    CASE WHEN load_timestamp IS NULL THEN 'null_load_timestamp' END
) AS reasons
FROM raw_transactions t
QUALIFY reasons <> ''
