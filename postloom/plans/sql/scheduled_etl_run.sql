SELECT
    batch_id,
    status,
    total_tweets,
    valid_tweets,
    if(status = 'success', valid_tweets, 0) AS tweets_uploaded,
    if(status = 'success', valid_engagement, 0) AS total_engagement,
    if(status = 'success', 'tweets/' || replace(batch_datetime[:10], '-', '/'), NULL) AS folder,
    (
        SELECT count(*) FROM stored_objects
        WHERE starts_with(object_key, 'tweets/')
            AND epoch_us(started_at) - epoch_us(last_modified) > 30 * 86400000000
    ) AS expired_objects
FROM {{batch_outcomes}}
