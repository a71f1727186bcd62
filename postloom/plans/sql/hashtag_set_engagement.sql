SELECT
    row_number() OVER (ORDER BY sum(engagement) DESC NULLS LAST, hashtags)::INTEGER AS position,
    hashtags,
    count(*) AS tweet_count,
    sum(engagement)::BIGINT AS total_engagement,
    {{rounded_mean(engagement, 0)}} AS avg_engagement
FROM {{posts_with_engagement}}
WHERE hashtags <> ''
GROUP BY hashtags
QUALIFY position <= 30
