WITH objects AS MATERIALIZED (SELECT doc FROM {{parsed_records}} WHERE json_type(doc) = 'OBJECT'),
members AS (
    SELECT unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS kind FROM objects
    UNION ALL
    SELECT
        'public_metrics.' || unnest(json_keys(doc, '$.public_metrics')),
        unnest(json_type(doc, '$.public_metrics.*'))
    FROM objects
),
declared AS (
    SELECT unnest([
        'id', 'text', 'created_at', 'author_id', 'username', 'public_metrics',
        'public_metrics.like_count', 'public_metrics.retweet_count',
        'public_metrics.reply_count', 'public_metrics.quote_count'
    ]) AS field, 'required' AS declared_as
    UNION ALL SELECT unnest(['lang', 'hashtags']), 'default'
),
counts AS (
    SELECT
        field,
        coalesce(declared_as, 'extra') AS role,
        count(*) FILTER (kind <> 'NULL') AS value_count,
        count(*) FILTER (kind = 'NULL') AS null_count,
        (SELECT count(*) FROM objects) - count(kind) AS absent_count
    FROM members FULL JOIN declared USING (field)
    GROUP BY field, declared_as
)
SELECT *, null_count + CASE role
    WHEN 'required' THEN absent_count WHEN 'extra' THEN value_count ELSE 0
END AS rejected_count
FROM counts
