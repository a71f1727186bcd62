SELECT
    month,
    row_number() OVER (
        PARTITION BY month ORDER BY sum(engagement) DESC NULLS LAST, username
    )::INTEGER AS position,
    username,
    count(*) AS tweet_count,
    sum(engagement)::BIGINT AS total_engagement
FROM (SELECT *, substr(created_at, 1, 7) AS month FROM {{posts_with_engagement}})
GROUP BY month, username
QUALIFY position <= 1000
