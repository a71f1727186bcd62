-- The rows of the five views once the staged delivery has replaced its batches.
WITH delivery AS (SELECT * EXCLUDE (failed, is_valid) FROM {{checked_flat_rows}} WHERE is_valid),
corrected AS MATERIALIZED (
    FROM processed_posts ANTI JOIN delivery USING (batch_id) UNION ALL BY NAME FROM delivery
)
SELECT
    view_name, key_a, key_b, tweet_count, total_engagement, avg_likes, max_likes, last_tweet_date,
    percentage
FROM (
    WITH processed_posts AS (FROM corrected)
    SELECT
        'daily_tweet_summary' AS view_name, tweet_date AS key_a, lang AS key_b,
        total_tweets AS tweet_count, *
    FROM {{daily_tweet_summary}}
    UNION ALL BY NAME SELECT 'hashtag_performance' AS view_name, hashtags AS key_a, *
    FROM {{hashtag_set_performance}}
    UNION ALL BY NAME SELECT 'user_performance' AS view_name, username AS key_a, user_id AS key_b, *
    FROM {{user_performance}}
    UNION ALL BY NAME SELECT 'language_trends' AS view_name, tweet_date AS key_a, lang AS key_b, *
    FROM {{language_trends}}
    UNION ALL BY NAME SELECT 'engagement_distribution' AS view_name, engagement_range AS key_a, *
    FROM {{engagement_distribution}}
)
