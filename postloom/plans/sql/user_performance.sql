SELECT
    username,
    user_id,
    count(*) AS tweet_count,
    {{total(like_count)}} AS total_likes,
    {{total(retweet_count)}} AS total_retweets,
    {{total(engagement)}} AS total_engagement,
    {{rounded_mean(like_count, 2)}} AS avg_likes,
    max(tweet_date) AS last_tweet_date
FROM {{posts_with_engagement}}
GROUP BY username, user_id
