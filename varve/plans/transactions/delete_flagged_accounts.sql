WITH flagged AS (
    SELECT account_id FROM account_records
    WHERE start_time IS NOT NULL
    QUALIFY delete_flag AND start_time = max(start_time) OVER (PARTITION BY account_id)
)
SELECT * FROM lake_transactions ANTI JOIN flagged USING (account_id)
