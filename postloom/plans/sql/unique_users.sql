SELECT
    count(DISTINCT username) AS unique_users,
    count(*) AS total_tweets,
    count(*) / nullif(count(DISTINCT username), 0) AS tweets_per_user
FROM processed_posts
