SELECT *, {{batch_timestamp}} AS ran_at, (
    list_count([post.id, post.text, post.created_at, post.author_id, post.username, post.lang]) = 6
    AND post.like_count >= 0 AND post.retweet_count >= 0
    AND post.reply_count >= 0 AND post.quote_count >= 0
    AND coalesce(json_type(doc, '$.hashtags'), 'ARRAY') = 'ARRAY'
    AND list_has_all(['VARCHAR'], post.tag_types)
    AND regexp_full_match(batch_id, '[0-9a-f]{32}') AND ran_at IS NOT NULL
) IS TRUE AS can_store
FROM {{checked_elements}}
