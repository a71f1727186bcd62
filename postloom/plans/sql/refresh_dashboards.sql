SELECT 'by_date' AS chart, tweet_date AS label, NULL::VARCHAR AS series, tweet_count AS value
FROM {{volume_by_day}}
UNION ALL SELECT 'by_hour', hour, NULL, tweet_count FROM {{volume_by_hour}}
UNION ALL SELECT 'by_language', lang, NULL, tweet_count FROM {{engagement_by_language}}
UNION ALL SELECT 'language_trend', tweet_date, lang, tweet_count FROM {{language_trends}}
UNION ALL SELECT 'language_likes', lang, NULL, avg_likes::BIGINT FROM {{engagement_by_language}}
UNION ALL SELECT 'top_tweets', tweet_id, NULL, total_engagement
FROM {{top_tweets}} WHERE position <= 20
UNION ALL SELECT 'top_hashtags', hashtags, NULL, occurrences FROM {{top_hashtag_sets}}
UNION ALL SELECT 'hashtag_engagement', hashtags, NULL, total_engagement
FROM {{hashtag_set_engagement}}
UNION ALL SELECT 'top_users', username, NULL, total_engagement FROM {{top_users}}
UNION ALL SELECT 'unique_users', NULL, NULL, unique_users FROM {{unique_users}}
