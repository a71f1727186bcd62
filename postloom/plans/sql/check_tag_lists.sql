WITH lists AS (
    SELECT
        *,
        coalesce(hashtags, []) AS tags,
        list_filter(tags, lambda tag: length(tag) BETWEEN 1 AND 50) AS good
    FROM feed_posts
)
SELECT
    id,
    make_timestamp(epoch_us(received_at)) AS received_at,
    len(tags)::INTEGER AS item_count,
    (len(tags) - len(good))::INTEGER AS bad_items,
    list_unique(tags) < list_count(tags) AS has_repeats,
    list_filter(good, lambda tag, i: list_position(good, tag) = i) AS clean_tags,
    bad_items = 0 AND NOT has_repeats AND item_count <= 10 AS is_valid
FROM lists
