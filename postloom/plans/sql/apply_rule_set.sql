WITH judged AS (
    SELECT [
        ('id_required', 'missing', id IS NOT NULL),
        ('id_digits', 'string_pattern_mismatch', regexp_full_match(id, '[0-9]+')),
        ('text_min', 'string_too_short', length(text) >= 1),
        ('text_max', 'string_too_long', length(text) <= 500),
        ('likes_min', 'greater_than_equal', public_metrics.like_count >= 0),
        ('likes_max', 'less_than_equal', public_metrics.like_count <= 10000000),
        ('lang_known', 'literal_error', lang IN ('en', 'es', 'fr')),
        ('not_repost', 'value_error', NOT starts_with(text, 'RT @')),
        ('secure_links', 'value_error', NOT contains(text, 'http://')),
        ('utc_time', 'value_error', ends_with(created_at, 'Z') OR ends_with(created_at, '+00:00')),
        ('quote_ratio', 'value_error', public_metrics.quote_count <= public_metrics.reply_count)
    ]::STRUCT(rule VARCHAR, error_code VARCHAR, holds BOOLEAN)[] AS outcomes
    FROM feed_posts
)
SELECT rule, error_code, count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS failed_rows
FROM (SELECT unnest(outcomes, recursive := true) FROM judged)
GROUP BY ALL
UNION ALL
SELECT 'all', NULL, count(*), count(*) FILTER (list_contains([o.holds FOR o IN outcomes], false))
FROM judged
