SELECT
    batch_id,
    if(passed, 'success', 'gate_failed') AS status,
    batch_datetime,
    if(passed, strftime(batch_datetime::TIMESTAMP, 'raw/year=%Y/month=%m/day=%d'), NULL)
        AS raw_folder,
    if(passed, valid_tweets, 0) AS tweets_count,
    if(passed, valid_likes, 0) AS total_likes
FROM (SELECT *, status <> 'gate_failed' AS passed FROM {{batch_outcomes}})
