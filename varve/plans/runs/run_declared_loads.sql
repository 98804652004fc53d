WITH priorities AS (
    SELECT o_custkey, ordered_on
    FROM (SELECT DISTINCT o_custkey, o_orderdate::DATE AS ordered_on, o_orderpriority FROM orders)
    WHERE o_custkey IS NOT NULL AND ordered_on IS NOT NULL
    GROUP BY ALL HAVING count(*) = 1
), batches AS (
    SELECT batch, lead(batch) OVER (ORDER BY batch) AS next_batch
    FROM (SELECT DISTINCT ts::DATE AS batch FROM events WHERE ts IS NOT NULL)
), sightings AS (
    SELECT user_id, ts::DATE AS batch, max(ts) AS ts FROM events WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT 'latest_edits' AS load_name, account_id AS key_value, load_timestamp AS changed_at, NULL::TIMESTAMP AS ended_at
FROM account_records WHERE load_timestamp IS NOT NULL
QUALIFY account_id IS NULL OR rank() OVER (PARTITION BY account_id ORDER BY load_timestamp::DATE DESC) = 1
UNION ALL
SELECT 'priority_history', o_custkey, ordered_on, lead(ordered_on) OVER (PARTITION BY o_custkey ORDER BY ordered_on) - 1
FROM priorities
UNION ALL
SELECT 'user_snapshot', s.user_id, s.ts, coalesce(later.ts, (b.next_batch + 1)::TIMESTAMP)
FROM sightings s JOIN batches b ON b.batch = s.batch
LEFT JOIN sightings later ON later.user_id = s.user_id AND later.batch = b.next_batch
