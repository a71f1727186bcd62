SELECT
    * REPLACE (coalesce(hashtags, '') AS hashtags, coalesce(lang, 'en') AS lang),
    list_sort(list_filter([
        if(tweet_id IS NULL, 'tweet_id', NULL),
        if(username IS NULL, 'username', NULL),
        if(user_id IS NULL, 'user_id', NULL),
        if(text IS NULL, 'text', NULL),
        if(created_at IS NULL, 'created_at', NULL),
        if(like_count >= 0, NULL, 'like_count'),
        if(retweet_count >= 0, NULL, 'retweet_count'),
        if(reply_count >= 0, NULL, 'reply_count'),
        if(quote_count >= 0, NULL, 'quote_count'),
        if(regexp_full_match(batch_id, '[0-9a-f]{32}'), NULL, 'batch_id'),
        if({{batch_timestamp}} IS NOT NULL, NULL, 'batch_datetime')
    ], lambda field: field IS NOT NULL)) AS failed,
    len(failed) = 0 AS is_valid
FROM staged_posts
