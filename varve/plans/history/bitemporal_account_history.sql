WITH versions AS (
    SELECT account_id, start_date, min(load_timestamp::DATE) AS known_on FROM raw_accounts
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL AND load_timestamp IS NOT NULL
    GROUP BY account_id, start_date
), beliefs AS (
    SELECT v.account_id, v.start_date AS valid_from, d.known_on,
           coalesce(
               lead(v.start_date) OVER (PARTITION BY v.account_id, d.known_on ORDER BY v.start_date) - 1,
               DATE '9999-12-31'
           ) AS valid_to
    FROM versions v
    JOIN (SELECT DISTINCT account_id, known_on FROM versions) d
      ON d.account_id = v.account_id AND d.known_on >= v.known_on
)
SELECT account_id, valid_from, valid_to, min(known_on) AS known_from,
       coalesce(
           lead(min(known_on)) OVER (PARTITION BY account_id, valid_from ORDER BY min(known_on)) - 1, DATE '9999-12-31'
       ) AS known_to
FROM beliefs
GROUP BY account_id, valid_from, valid_to
