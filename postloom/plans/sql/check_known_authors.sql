SELECT
    user_id,
    count(*) AS row_count,
    count(DISTINCT tweet_id) AS tweet_count,
    min(batch_datetime) AS first_batch_datetime
FROM processed_posts ANTI JOIN account_records USING (user_id)
GROUP BY user_id
