SELECT
    nullif(id, '') AS id,
    nullif(text, '') AS text,
    nullif(created_at, '') AS created_at,
    nullif(author_id, '') AS author_id,
    nullif(username, '') AS username,
    nullif(lang, '') AS lang,
    public_metrics.*,
    nullif(list_aggregate(hashtags, 'string_agg', ','), '') AS hashtags
FROM feed_posts
