WITH fitting AS (
    SELECT
        tweet_date,
        lang,
        try_cast(like_count AS DECIMAL(13))::BIGINT AS likes,
        try_cast(retweet_count AS DECIMAL(13))::BIGINT AS retweets,
        try_cast(reply_count AS DECIMAL(13))::BIGINT AS replies,
        try_cast(quote_count AS DECIMAL(13))::BIGINT AS quotes,
        try_cast(engagement AS DECIMAL(13))::BIGINT AS total
    FROM {{posts_with_engagement}}
)
SELECT
    tweet_date,
    lang,
    count(*) AS total_tweets,
    sum(likes)::DECIMAL(25, 2) AS total_likes,
    sum(retweets)::DECIMAL(25, 2) AS total_retweets,
    sum(replies)::DECIMAL(25, 2) AS total_replies,
    sum(quotes)::DECIMAL(25, 2) AS total_quotes,
    sum(total)::DECIMAL(25, 2) AS total_engagement,
    {{rounded_mean(likes, 2)}}::DECIMAL(16, 2) AS avg_likes,
    {{rounded_mean(retweets, 2)}}::DECIMAL(16, 2) AS avg_retweets,
    {{rounded_mean(replies, 2)}}::DECIMAL(16, 2) AS avg_replies,
    {{rounded_mean(quotes, 2)}}::DECIMAL(16, 2) AS avg_quotes,
    max(likes)::DECIMAL(15, 2) AS max_likes,
    max(retweets)::DECIMAL(15, 2) AS max_retweets
FROM fitting
GROUP BY tweet_date, lang
