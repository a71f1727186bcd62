SELECT
    tweet_date,
    lang,
    count(*) AS total_tweets,
    {{total(like_count)}} AS total_likes,
    {{total(retweet_count)}} AS total_retweets,
    {{total(reply_count)}} AS total_replies,
    {{total(quote_count)}} AS total_quotes,
    {{total(engagement)}} AS total_engagement,
    {{rounded_mean(like_count, 2)}} AS avg_likes,
    {{rounded_mean(retweet_count, 2)}} AS avg_retweets,
    {{rounded_mean(reply_count, 2)}} AS avg_replies,
    {{rounded_mean(quote_count, 2)}} AS avg_quotes,
    max(like_count) AS max_likes,
    max(retweet_count) AS max_retweets
FROM {{posts_with_engagement}}
GROUP BY tweet_date, lang
