WITH messages AS (
    SELECT received_at::DATE AS received_date,
           json_keys(CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END) AS members,
           ['account_id', 'first_name', 'last_name', 'address', 'email', 'mobile', 'start_time', 'end_time',
            'delete_flag', 'load_timestamp'] AS declared
    FROM account_messages
    WHERE members IS NOT NULL
), fields AS (
    SELECT DISTINCT received_date, unnest(members || declared) AS field_name FROM messages
)
SELECT received_date, field_name, list_contains(declared, field_name) AS is_declared,
       count(*) FILTER (list_contains(members, field_name)) AS present_count,
       count(*) FILTER (NOT list_contains(members, field_name)) AS missing_count
FROM fields JOIN messages USING (received_date)
GROUP BY ALL
