SELECT
    batch_datetime[1:4] AS year, batch_datetime[6:7] AS month, batch_datetime[9:10] AS day,
    count(*) AS row_count,
    count(DISTINCT batch_id) AS batch_count,
    sum(like_count)::BIGINT AS total_likes,
    count(*) FILTER (hashtags IS NULL) AS null_hashtags,
    count(*) FILTER (hashtags = '') AS empty_hashtags
FROM processed_posts
GROUP BY ALL
