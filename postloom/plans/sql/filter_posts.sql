SELECT tweet_id, username, text, created_at, like_count, retweet_count, reply_count, quote_count
FROM processed_posts
WHERE lang = 'en' AND like_count > 100 AND created_at BETWEEN '2026-06-01' AND '2026-06-30'
