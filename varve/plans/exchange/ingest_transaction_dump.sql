WITH split AS (
    SELECT file_name,
           list_transform(
               regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           ) AS fields
    FROM transaction_dump
    WHERE line_no > 1 AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*|)){10}')
), well_formed AS (
    SELECT * FROM split
    WHERE list_bool_and(list_transform(fields, lambda f, place: f IS NULL OR CASE
        WHEN place IN (1, 2) THEN regexp_full_match(f, '[-+]?\d+') AND try_cast(f AS BIGINT) IS NOT NULL
        WHEN place = 4 THEN regexp_full_match(f, '-?\d+(\.\d+)?')
        WHEN place = 9 THEN lower(f) IN ('true', 'false')
        WHEN place IN (3, 7, 8, 10) THEN f NOT LIKE '0000%' AND try_cast(f AS TIMESTAMP) IS NOT NULL
             AND regexp_full_match(f, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        ELSE true END))
)
SELECT file_name, try_cast(fields[1] AS BIGINT) AS transaction_id, try_cast(fields[2] AS BIGINT) AS account_id,
       try_cast(fields[3] AS TIMESTAMP) AS transaction_date,
       -- The cast takes ties away from zero, so a tie after an even digit is cut off first.
       try_cast(regexp_replace(fields[4], '(\.\d[02468])50*$', '\1') AS DECIMAL(18, 2)) AS amount,
       fields[5] AS transaction_type, fields[6] AS description,
       try_cast(fields[7] AS TIMESTAMP) AS start_time, try_cast(fields[8] AS TIMESTAMP) AS end_time,
       lower(fields[9]) = 'true' AS delete_flag, try_cast(fields[10] AS TIMESTAMP) AS load_timestamp
FROM well_formed
WHERE fields[4] IS NULL OR amount IS NOT NULL
