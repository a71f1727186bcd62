SELECT
    *,
    substr(created_at, 1, 10) AS tweet_date,
    {{capped(like_count::HUGEINT + retweet_count + reply_count + quote_count)}} AS engagement
FROM processed_posts
