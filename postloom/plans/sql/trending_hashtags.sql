WITH uses AS (
    SELECT try_cast(tweet_date AS DATE) AS tweet_date, tweet_id, unnest(tags) AS tag
    FROM {{posts_with_tags}}
    WHERE regexp_full_match(tweet_date, '\d{4}-\d\d-\d\d') AND tweet_date NOT LIKE '0000%'
),
daily AS (
    SELECT tweet_date, tag, count(DISTINCT tweet_id) AS tweet_count
    FROM uses WHERE tweet_date IS NOT NULL GROUP BY ALL
)
SELECT today.*, coalesce(sum(earlier.tweet_count), 0)::BIGINT AS previous_week_count
FROM daily AS today LEFT JOIN daily AS earlier
    ON today.tag = earlier.tag AND today.tweet_date - earlier.tweet_date BETWEEN 1 AND 7
GROUP BY today.tweet_date, today.tag, today.tweet_count
HAVING today.tweet_count >= 5 AND 7 * today.tweet_count >= 3 * previous_week_count
