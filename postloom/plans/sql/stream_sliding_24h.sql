WITH windowed AS (
    SELECT *, make_timestamp(hour_micros) - to_hours(unnest(range(24))) AS window_start
    FROM {{timed_deliveries}}
)
SELECT
    window_start,
    lang,
    window_start + INTERVAL 24 HOURS AS window_end,
    count(*) AS tweet_count,
    coalesce(sum(public_metrics.like_count), 0)::BIGINT AS total_likes,
    coalesce(sum(public_metrics.retweet_count), 0)::BIGINT AS total_retweets
FROM windowed
GROUP BY ALL
