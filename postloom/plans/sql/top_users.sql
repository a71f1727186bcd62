SELECT
    row_number() OVER (ORDER BY sum(engagement) DESC NULLS LAST, username)::INTEGER AS position,
    username,
    count(*) AS tweet_count,
    sum(engagement)::BIGINT AS total_engagement,
    {{rounded_mean(engagement, 0)}} AS avg_engagement
FROM {{posts_with_engagement}}
GROUP BY username
QUALIFY position <= 50
