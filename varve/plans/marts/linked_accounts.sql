WITH RECURSIVE cleaned AS (
    SELECT account_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email,
           regexp_replace(mobile, '[^0-9]', '', 'g') AS mobile
    FROM raw_accounts WHERE account_id IS NOT NULL
), contacts AS (
    SELECT account_id, 'email ' || email AS contact FROM cleaned WHERE email <> '' AND email NOT LIKE '%.invalid'
    UNION SELECT account_id, 'mobile ' || mobile FROM cleaned WHERE mobile <> ''
), links AS (
    SELECT DISTINCT a.account_id AS one, b.account_id AS other FROM contacts a JOIN contacts b USING (contact)
), reached AS (
    SELECT account_id, account_id AS origin FROM cleaned
    UNION
    SELECT other, origin FROM reached JOIN links ON one = account_id WHERE other > origin
)
SELECT account_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY account_id
