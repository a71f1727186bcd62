SELECT
    row_number() OVER (ORDER BY sum(engagement) DESC NULLS LAST, hashtags)::INTEGER AS position,
    hashtags,
    count(*) AS tweet_count,
    sum(like_count)::BIGINT AS total_likes,
    sum(engagement)::BIGINT AS total_engagement
FROM {{posts_with_engagement}}
WHERE hashtags <> '' AND tweet_date BETWEEN '2026-06-04' AND '2026-07-04'
GROUP BY hashtags
QUALIFY position <= 50
