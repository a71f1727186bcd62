SELECT
    row_number() OVER (ORDER BY count(*) DESC, tag)::INTEGER AS position,
    tag,
    count(*) AS occurrences
FROM (SELECT unnest(tags) AS tag FROM {{posts_with_tags}})
GROUP BY tag
QUALIFY position <= 10
