SELECT
    batch_id,
    started_at,
    strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%d %H:%M:%S') AS batch_datetime,
    count(record_id) AS total_tweets,
    count(*) FILTER (is_valid) AS valid_tweets,
    coalesce(sum(post.like_count) FILTER (is_valid), 0)::BIGINT AS valid_likes,
    coalesce(sum(
        post.like_count::HUGEINT + post.retweet_count + post.reply_count + post.quote_count
    ) FILTER (is_valid), 0)::BIGINT AS valid_engagement,
    CASE
        WHEN total_tweets = 0 OR valid_tweets * 5 < total_tweets * 4 THEN 'gate_failed'
        WHEN NOT regexp_full_match(batch_id, '[0-9a-f]{32}') THEN 'clean_failed'
        ELSE 'success'
    END AS status
FROM landing_batches LEFT JOIN {{checked_records}} USING (batch_id)
GROUP BY batch_id, started_at
