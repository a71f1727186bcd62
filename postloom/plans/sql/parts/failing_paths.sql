-- The places where `doc`, whose fields are in `post`, breaks the post schema, in field order.
CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN ['unknown'] ELSE list_filter(
    [
        if(regexp_full_match(post.id, '\p{Nd}{10,}'), NULL, 'id'),
        if(length(post.text) BETWEEN 1 AND 500, NULL, 'text'),
        if({{instant_micros(post.created_at)}} IS NOT NULL, NULL, 'created_at'),
        if(post.author_id IS NOT NULL, NULL, 'author_id'),
        if(length(post.username) BETWEEN 1 AND 50, NULL, 'username'),
        if(NOT json_exists(doc, '$.lang') OR regexp_full_match(post.lang, '\pL{2,5}'), NULL, 'lang')
    ]
    || CASE WHEN json_type(doc, '$.public_metrics') = 'OBJECT' THEN [
        if(post.like_count BETWEEN 0 AND 10000000, NULL, 'public_metrics.like_count'),
        if(post.retweet_count BETWEEN 0 AND 10000000, NULL, 'public_metrics.retweet_count'),
        if(post.reply_count BETWEEN 0 AND 10000000, NULL, 'public_metrics.reply_count'),
        if(post.quote_count BETWEEN 0 AND 10000000, NULL, 'public_metrics.quote_count')
    ] ELSE ['public_metrics'] END
    || CASE
        WHEN json_type(doc, '$.hashtags') <> 'ARRAY' THEN ['hashtags']
        WHEN NOT list_has_all(['VARCHAR'], post.tag_types) THEN list_transform(
            post.tag_types, lambda kind, i: if(kind = 'VARCHAR', NULL, 'hashtags.' || (i - 1))
        )
        WHEN list_contains(post.hashtags, '') THEN ['hashtags']
        ELSE []
    END,
    lambda path: path IS NOT NULL
) END
