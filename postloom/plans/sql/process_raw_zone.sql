SELECT
    post.id AS tweet_id, post.username, post.author_id AS user_id, post.text,
    post.like_count, post.retweet_count, post.reply_count, post.quote_count,
    coalesce(array_to_string(post.hashtags, ','), '') AS hashtags,
    post.lang, post.created_at, batch_id, batch_datetime,
    strftime(ran_at, '%Y') AS year, strftime(ran_at, '%m') AS month, strftime(ran_at, '%d') AS day
FROM {{storable_elements}}
WHERE can_store
