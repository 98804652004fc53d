WITH RECURSIVE logged AS (
    SELECT *,
           CASE WHEN try_cast(business_date AS DATE)::VARCHAR = business_date AND length(business_date) = 10
                THEN try_cast(business_date AS DATE) END AS batch_date
    FROM load_runs
), runs AS (
    SELECT *, row_number() OVER (ORDER BY run_id) AS run_no FROM logged
    WHERE job_name = 'snapshot' AND batch_date IS NOT NULL
), batches AS (
    SELECT account_id, run_no, max(start_date) AS start_date
    FROM account_extracts JOIN runs ON load_timestamp::DATE = batch_date AND load_timestamp <= run_ts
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
    SELECT s.account_id, s.ended AS opened, coalesce(b.start_date::TIMESTAMP, r.run_ts) AS valid_to,
           CASE WHEN b.account_id IS NULL THEN 'deleted' ELSE 'superseded' END AS end_reason
    FROM states s
    JOIN runs r ON r.run_no = s.run_no
    LEFT JOIN batches b ON b.account_id = s.account_id AND b.run_no = s.run_no
    WHERE s.ended IS NOT NULL
)
SELECT account_id, opened::TIMESTAMP AS valid_from, valid_to, end_reason, run_id
FROM states JOIN runs USING (run_no) LEFT JOIN endings USING (account_id, opened)
WHERE opened IS NOT NULL
