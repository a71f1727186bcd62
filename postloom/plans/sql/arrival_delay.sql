WITH moments AS (
    SELECT tweet_id, {{instant_micros(created_at)}} AS made, epoch_us({{batch_timestamp}}) AS kept
    FROM processed_posts
    WHERE length(batch_datetime) = 19
),
delays AS (
    SELECT floor((min(kept) - min(made)) / 86400000000)::BIGINT AS delay_days
    FROM moments
    WHERE made IS NOT NULL AND kept IS NOT NULL
    GROUP BY tweet_id
)
SELECT
    delay_days,
    count(*) AS tweet_count,
    sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS cumulative_share
FROM delays
GROUP BY delay_days
