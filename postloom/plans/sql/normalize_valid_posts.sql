SELECT
    record_id, batch_id, post.id, post.text, post.created_at, post.author_id, post.username,
    coalesce(lower(post.lang), 'en') AS lang,
    {
        like_count: post.like_count, retweet_count: post.retweet_count,
        reply_count: post.reply_count, quote_count: post.quote_count
    } AS public_metrics,
    post.hashtags
FROM {{checked_records}}
WHERE is_valid
