WITH RECURSIVE daily AS (
    SELECT *, load_timestamp::DATE AS load_date FROM account_extracts
    WHERE account_id IS NOT NULL AND load_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, load_timestamp::DATE
        ORDER BY start_date DESC NULLS LAST, load_timestamp DESC NULLS LAST, first_name DESC NULLS LAST,
            last_name DESC NULLS LAST, address DESC NULLS LAST, email DESC NULLS LAST,
            mobile DESC NULLS LAST, end_date DESC NULLS LAST
    ) = 1
), runs AS (
    SELECT load_date, load_date + INTERVAL 23 HOUR AS run_ts, row_number() OVER (ORDER BY load_date) AS run_no
    FROM (SELECT DISTINCT load_timestamp::DATE AS load_date FROM account_extracts WHERE load_timestamp IS NOT NULL)
), batches AS (
    SELECT daily.*, run_no FROM daily JOIN runs USING (load_date)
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
SELECT batches.* EXCLUDE (load_date, run_no), md5(account_id || '|' || start_date) AS scd_id,
       start_date::TIMESTAMP AS updated_at, start_date::TIMESTAMP AS valid_from, valid_to
FROM batches JOIN states USING (account_id, run_no) LEFT JOIN endings USING (account_id, opened)
WHERE opened IS NOT NULL
