SELECT
    username,
    count(*) AS total_tweets,
    {{rounded_mean(like_count, 0)}} AS avg_likes,
    max(retweet_count) AS max_retweets,
    sum(like_count + retweet_count)::BIGINT AS likes_plus_retweets
FROM processed_posts
GROUP BY username
