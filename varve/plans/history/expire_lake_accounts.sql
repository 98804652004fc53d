SELECT * REPLACE (
    coalesce((
        SELECT min(feed.start_date) - 1 FROM raw_accounts feed
        WHERE feed.account_id = kept.account_id AND feed.start_date > kept.start_date
          AND kept.end_date = DATE '9999-12-31'
    ), kept.end_date) AS end_date
)
FROM lake_accounts kept
