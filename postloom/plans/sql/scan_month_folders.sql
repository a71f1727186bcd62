SELECT
    lang,
    count(*) AS tweet_count,
    {{rounded_mean(like_count, 0)}} AS avg_likes,
    {{rounded_mean(retweet_count, 0)}} AS avg_retweets
FROM processed_posts
WHERE batch_datetime LIKE '2026_06%' AND created_at > '2026-06-15'
GROUP BY lang
