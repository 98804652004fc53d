WITH extract_days AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS day_no
    FROM (SELECT DISTINCT load_timestamp::DATE AS load_date FROM account_extracts WHERE load_timestamp IS NOT NULL)
), present AS (
    SELECT account_id, day_no, max(start_date) AS start_date
    FROM account_extracts JOIN extract_days ON load_date = load_timestamp::DATE
    WHERE account_id IS NOT NULL
    GROUP BY account_id, day_no
)
SELECT load_date, coalesce(n.account_id, o.account_id) AS account_id,
       CASE WHEN o.account_id IS NULL THEN 'insert' WHEN n.account_id IS NULL THEN 'delete'
            WHEN n.start_date > o.start_date THEN 'update' WHEN n.start_date < o.start_date THEN 'stale'
       END AS change_kind,
       o.start_date AS old_start_date, n.start_date AS new_start_date
FROM present o
FULL JOIN present n ON n.account_id = o.account_id AND n.day_no = o.day_no + 1
JOIN extract_days d ON d.day_no = coalesce(n.day_no, o.day_no + 1)
WHERE change_kind IS NOT NULL
