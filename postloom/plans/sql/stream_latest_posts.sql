SELECT
    id,
    count(*) OVER post AS deliveries,
    make_timestamp(epoch_us(min(received_at) OVER post)) AS first_received_at,
    make_timestamp(epoch_us(received_at)) AS last_received_at,
    like_count, retweet_count, reply_count, quote_count
FROM (SELECT id, received_at, public_metrics.* FROM feed_posts WHERE id IS NOT NULL)
WINDOW post AS (PARTITION BY id)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY received_at DESC, like_count DESC NULLS LAST, retweet_count DESC NULLS LAST,
        reply_count DESC NULLS LAST, quote_count DESC NULLS LAST
) = 1
