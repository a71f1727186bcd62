SELECT
    record_id, id AS tweet_id, username, author_id AS user_id, text, public_metrics.*,
    coalesce(array_to_string(hashtags, ','), '') AS hashtags, lang, created_at, batch_id,
    strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%d %H:%M:%S') AS batch_datetime
FROM {{normalize_valid_posts}} JOIN landing_batches USING (batch_id)
WHERE regexp_full_match(batch_id, '[0-9a-f]{32}')
