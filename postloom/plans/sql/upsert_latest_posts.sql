WITH kept AS (SELECT * FROM processed_posts QUALIFY {{recency}} = 1),
delivery AS (
    SELECT * EXCLUDE (failed, is_valid)
        REPLACE (strftime({{batch_timestamp}}, '%Y-%m-%d %H:%M:%S') AS batch_datetime)
    FROM {{checked_flat_rows}}
    WHERE is_valid
),
candidates AS (SELECT * FROM delivery QUALIFY {{recency}} = 1),
winners AS (
    SELECT candidates.*, if(kept.tweet_id IS NULL, 'inserted', 'updated') AS action
    FROM candidates LEFT JOIN kept ON candidates.tweet_id = kept.tweet_id
    WHERE kept.tweet_id IS NULL OR candidates.batch_datetime > kept.batch_datetime
)
SELECT * FROM winners
UNION ALL
SELECT *, 'unchanged' FROM kept ANTI JOIN winners USING (tweet_id)
