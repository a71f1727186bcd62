WITH chosen AS (
    SELECT *, (SELECT tag FROM {{top_hashtags}} WHERE position = 1) AS tag FROM {{posts_with_tags}}
)
SELECT tag, tweet_id, username, text, created_at, hashtags, engagement AS total_engagement
FROM chosen
WHERE list_contains(tags, tag)
