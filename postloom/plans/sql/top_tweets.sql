SELECT
    row_number() OVER (
        ORDER BY engagement DESC NULLS LAST, tweet_id, username, text, created_at,
            like_count NULLS LAST, retweet_count NULLS LAST,
            reply_count NULLS LAST, quote_count NULLS LAST
    )::INTEGER AS position,
    tweet_id, username, text, created_at, like_count, retweet_count, reply_count, quote_count,
    engagement AS total_engagement
FROM {{posts_with_engagement}}
QUALIFY position <= 100
