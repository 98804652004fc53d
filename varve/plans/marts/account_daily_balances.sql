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
SELECT account_id, transaction_date::DATE AS balance_date,
       coalesce(sum(amount) FILTER (transaction_type = 'credit'), 0)::DECIMAL(28, 2) AS credits,
       coalesce(sum(amount) FILTER (transaction_type = 'debit'), 0)::DECIMAL(28, 2) AS debits,
       (sum(credits - debits) OVER (PARTITION BY account_id ORDER BY balance_date))::DECIMAL(28, 2) AS balance
FROM latest
WHERE delete_flag IS NOT TRUE AND account_id IS NOT NULL AND amount IS NOT NULL
  AND transaction_type IN ('credit', 'debit') AND transaction_date IS NOT NULL
GROUP BY account_id, balance_date
