SELECT * EXCLUDE (received_at) FROM feed_posts
