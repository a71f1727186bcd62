WITH totals(view_name, row_count, tweets, engagement) AS (
    SELECT 'daily_tweet_summary', count(*), sum(total_tweets), sum(total_engagement)
    FROM {{daily_tweet_summary}}
    UNION ALL SELECT 'hashtag_performance', count(*), sum(tweet_count), sum(total_engagement)
    FROM {{hashtag_set_performance}}
    UNION ALL SELECT 'user_performance', count(*), sum(tweet_count), sum(total_engagement)
    FROM {{user_performance}}
    UNION ALL SELECT 'language_trends', count(*), sum(tweet_count), sum(total_engagement)
    FROM {{language_trends}}
    UNION ALL SELECT 'engagement_distribution', count(*), sum(tweet_count), NULL
    FROM {{engagement_distribution}}
)
SELECT
    view_name,
    row_count,
    coalesce(tweets, 0)::BIGINT AS tweet_count,
    {{capped(engagement)}} AS total_engagement
FROM totals
