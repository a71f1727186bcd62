SELECT
    batch_id,
    1 AS attempt,
    status,
    if(status = 'success', valid_tweets, 0) AS stored_rows,
    if(status = 'success', valid_likes, 0) AS stored_likes
FROM {{batch_outcomes}}
