WITH versions AS (
    SELECT *
    FROM (SELECT DISTINCT account_id, first_name, last_name, address, email, mobile, start_date FROM raw_accounts)
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY account_id, start_date) = 1
), inserted AS (
    SELECT * FROM versions
    JOIN (VALUES (1, DATE '2024-10-13'), (2, DATE '2024-11-04'), (3, DATE '2024-10-13')) runs(run_no, start_date)
    USING (start_date)
)
SELECT * EXCLUDE (run_no), start_date AS valid_from,
       coalesce((
           SELECT arg_min(later.start_date, later.run_no) - 1 FROM inserted later
           WHERE later.account_id = v.account_id AND later.run_no > v.run_no AND later.start_date > v.start_date
       ), DATE '9999-12-31') AS valid_to,
       upper(md5(account_id::VARCHAR)) AS scd_id, 0 AS dlet_flag
FROM inserted v
