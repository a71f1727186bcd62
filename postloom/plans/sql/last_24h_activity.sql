WITH timed AS (SELECT *, {{instant_micros(created_at)}} AS made FROM processed_posts)
SELECT
    substr(created_at, 1, 10) AS tweet_date,
    substr(created_at, 12, 5) AS time_hour,
    lang,
    count(*) AS tweet_count,
    sum(like_count)::BIGINT AS total_likes,
    sum(retweet_count)::BIGINT AS total_retweets
FROM timed
WHERE made >= (SELECT max(made) FROM timed) - 86400000000
GROUP BY ALL
