WITH RECURSIVE runs AS (
    SELECT load_date, load_date + INTERVAL 23 HOUR AS run_ts, row_number() OVER (ORDER BY load_date) AS run_no
    FROM (SELECT load_timestamp::DATE AS load_date FROM account_extracts UNION SELECT DATE '2024-11-04')
    WHERE load_date <= DATE '2024-11-04'
), batches AS (
    SELECT account_id, run_no, max(start_date) AS start_date
    FROM account_extracts JOIN runs ON load_timestamp::DATE = load_date
    WHERE account_id IS NOT NULL
    GROUP BY account_id, run_no
), states AS (
    SELECT DISTINCT account_id, 0::BIGINT AS run_no, NULL::DATE AS opened, NULL::DATE AS ended,
           NULL::DATE AS open_date, []::DATE[] AS ever_stored
    FROM batches
    UNION ALL
    SELECT account_id, run_no, opened, ended,
           coalesce(opened, CASE WHEN ended IS NULL THEN open_date END),
           CASE WHEN opened IS NULL THEN ever_stored ELSE list_append(ever_stored, opened) END
    FROM (
        SELECT s.account_id, r.run_no, s.open_date, s.ever_stored,
               CASE WHEN (s.open_date IS NULL OR b.start_date > s.open_date)
                     AND NOT list_contains(s.ever_stored, b.start_date) THEN b.start_date END AS opened,
               CASE WHEN b.account_id IS NULL OR b.start_date > s.open_date THEN s.open_date END AS ended
        FROM states s
        JOIN runs r ON r.run_no = s.run_no + 1
        LEFT JOIN batches b ON b.account_id = s.account_id AND b.run_no = r.run_no
    )
), endings AS (
    SELECT s.account_id, s.run_no, s.ended, coalesce(b.start_date::TIMESTAMP, r.run_ts) AS valid_to,
           CASE WHEN b.account_id IS NULL THEN 'delete' ELSE 'supersede' END AS action
    FROM states s
    JOIN runs r ON r.run_no = s.run_no
    LEFT JOIN batches b ON b.account_id = s.account_id AND b.run_no = s.run_no
    WHERE s.ended IS NOT NULL
)
SELECT account_id, ended::TIMESTAMP AS valid_from, valid_to, action
FROM endings WHERE run_no = (SELECT max(run_no) FROM runs)
UNION ALL
SELECT account_id, opened::TIMESTAMP, NULL, 'insert'
FROM states WHERE opened IS NOT NULL AND run_no = (SELECT max(run_no) FROM runs)
