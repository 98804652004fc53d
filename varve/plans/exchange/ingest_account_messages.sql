WITH objects AS (
    SELECT message_id, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM account_messages
), decoded AS (
    SELECT message_id, doc,
           CASE WHEN json_type(doc, 'account_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> 'account_id' AS BIGINT) END AS account_id,
           CASE WHEN json_type(doc, 'first_name') = 'VARCHAR' THEN doc ->> 'first_name' END AS first_name,
           CASE WHEN json_type(doc, 'last_name') = 'VARCHAR' THEN doc ->> 'last_name' END AS last_name,
           CASE WHEN json_type(doc, 'address') = 'VARCHAR' THEN doc ->> 'address' END AS address,
           CASE WHEN json_type(doc, 'email') = 'VARCHAR' THEN doc ->> 'email' END AS email,
           CASE WHEN json_type(doc, 'mobile') = 'VARCHAR' THEN doc ->> 'mobile' END AS mobile,
           try_cast(CASE
               WHEN (doc ->> 'start_date') IS NOT NULL THEN regexp_extract(doc ->> 'start_date', '^\d{4}-\d\d-\d\d$')
               ELSE regexp_extract(
                   doc ->> 'start_time', '^(\d{4}-\d\d-\d\d) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$', 1
               )
           END AS DATE) AS start_date,
           coalesce((doc -> 'delete_flag')::VARCHAR = 'true', false) AS delete_flag
    FROM objects
), checked AS (
    SELECT message_id,
           CASE WHEN doc IS NULL THEN 'malformed' WHEN account_id IS NULL THEN 'bad_id'
                WHEN start_date IS NULL OR year(start_date) < 1 THEN 'bad_start' ELSE 'ok' END AS message_status,
           * EXCLUDE (message_id, doc)
    FROM decoded
)
SELECT * FROM checked WHERE message_status = 'ok'
UNION ALL BY NAME SELECT message_id, message_status FROM checked WHERE message_status <> 'ok'
