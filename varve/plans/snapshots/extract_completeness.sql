WITH present AS (
    SELECT DISTINCT account_id, load_timestamp::DATE AS seen_on FROM account_extracts
    WHERE account_id IS NOT NULL AND load_timestamp IS NOT NULL
), calendar AS (
    SELECT load_date, (SELECT max(seen_on) FROM present WHERE seen_on < load_date) AS previous_date
    FROM (SELECT unnest(generate_series(min(seen_on), max(seen_on), INTERVAL 1 DAY))::DATE AS load_date FROM present)
)
SELECT load_date, count(*) FILTER (seen_on = load_date) AS account_count, previous_date,
       count(DISTINCT account_id) - account_count AS missing_count,
       missing_count / nullif(count(*) FILTER (seen_on = previous_date), 0) AS missing_share
FROM calendar JOIN present ON seen_on IN (load_date, previous_date)
GROUP BY load_date, previous_date
