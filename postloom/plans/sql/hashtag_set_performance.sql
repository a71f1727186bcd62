SELECT
    hashtags,
    count(*) AS tweet_count,
    {{total(like_count)}} AS total_likes,
    {{total(engagement)}} AS total_engagement,
    {{rounded_mean(like_count, 2)}} AS avg_likes
FROM {{posts_with_engagement}}
WHERE hashtags <> ''
GROUP BY hashtags
