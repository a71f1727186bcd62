WITH uses AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS day, {{stripped(item)}} AS tag
    FROM (SELECT received_at, unnest(hashtags) AS item FROM feed_posts)
)
SELECT
    day,
    row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, tag)::INTEGER AS position,
    tag,
    count(*) AS occurrences
FROM uses
WHERE tag <> ''
GROUP BY day, tag
QUALIFY position <= 10
