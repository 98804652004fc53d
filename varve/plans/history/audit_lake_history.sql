WITH checked AS (
    SELECT *, CASE WHEN end_date >= start_date THEN max(end_date) OVER (
                  PARTITION BY account_id, end_date >= start_date ORDER BY start_date, end_date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) END AS covered_until
    FROM lake_accounts WHERE account_id IS NOT NULL
)
SELECT account_id, count(*) AS row_count,
       count(*) FILTER (end_date = DATE '9999-12-31') AS open_rows,
       count(*) FILTER (start_date IS NULL OR end_date IS NULL) AS incomplete_rows,
       count(*) FILTER (end_date < start_date) AS inverted_rows,
       count(*) FILTER (start_date <= covered_until) AS overlap_rows,
       count(*) FILTER (start_date > covered_until + 1) AS gap_rows
FROM checked
GROUP BY account_id
HAVING open_rows > 1 OR incomplete_rows + inverted_rows + overlap_rows + gap_rows > 0
