SELECT substr(created_at, 1, 13) AS hour, count(*) AS tweet_count FROM processed_posts GROUP BY ALL
