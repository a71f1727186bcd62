SELECT
    make_timestamp(hour_micros) AS hour_start,
    count(*) FILTER (NOT late) AS tweet_count,
    count(*) FILTER (late) AS late_count,
    coalesce(sum(public_metrics.like_count) FILTER (NOT late), 0)::BIGINT AS total_likes
FROM (SELECT *, epoch_us(received_at) - made > 86400000000 AS late FROM {{timed_deliveries}})
GROUP BY ALL
