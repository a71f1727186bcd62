SELECT
    lang,
    count(*) AS tweet_count,
    {{rounded_mean(like_count, 0)}} AS avg_likes,
    {{rounded_mean(retweet_count, 0)}} AS avg_retweets,
    {{rounded_mean(reply_count, 0)}} AS avg_replies,
    {{rounded_mean(quote_count, 0)}} AS avg_quotes
FROM processed_posts
GROUP BY lang
