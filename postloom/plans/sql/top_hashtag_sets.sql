SELECT
    row_number() OVER (ORDER BY count(*) DESC, hashtags)::INTEGER AS position,
    hashtags,
    count(*) AS occurrences,
    {{rounded_mean(like_count, 0)}} AS avg_likes
FROM processed_posts
WHERE hashtags <> ''
GROUP BY hashtags
QUALIFY position <= 50
