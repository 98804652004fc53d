WITH extract_days AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS day_no
    FROM (SELECT DISTINCT load_timestamp::DATE AS load_date FROM account_extracts WHERE load_timestamp IS NOT NULL)
), present AS (
    SELECT DISTINCT account_id, load_date, day_no,
           day_no - dense_rank() OVER (PARTITION BY account_id ORDER BY day_no) AS island
    FROM account_extracts JOIN extract_days ON load_date = load_timestamp::DATE
    WHERE account_id IS NOT NULL
), spells AS (
    SELECT account_id, (row_number() OVER (PARTITION BY account_id ORDER BY island))::INTEGER AS spell_no,
           min(load_date) AS first_date, max(load_date) AS last_date, count(*) AS extract_count
    FROM present
    GROUP BY account_id, island
)
SELECT *, (SELECT min(load_date) FROM extract_days WHERE load_date > last_date) AS missing_date FROM spells
