WITH per_batch AS (
    SELECT tweet_id, batch_datetime, max(engagement) AS reading
    FROM {{posts_with_engagement}}
    WHERE engagement IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT *, reading - lag(reading) OVER (PARTITION BY tweet_id ORDER BY batch_datetime) AS step
    FROM per_batch
)
SELECT
    tweet_id,
    count(*) AS readings,
    arg_min(reading, batch_datetime) AS first_engagement,
    arg_max(reading, batch_datetime) AS last_engagement,
    last_engagement - first_engagement AS growth,
    max(step) AS largest_step,
    count(*) FILTER (step < 0) AS drops
FROM steps
GROUP BY tweet_id
HAVING count(*) >= 2
