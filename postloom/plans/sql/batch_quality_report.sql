SELECT
    batch_id,
    count(record_id) AS total_tweets,
    count(*) FILTER (is_valid) AS valid_tweets,
    count(*) FILTER (NOT is_valid) AS invalid_tweets,
    coalesce(sum(len(paths)), 0)::BIGINT AS error_count,
    count(*) FILTER (list_contains(paths, 'text')) AS null_text_count,
    coalesce(sum(len(list_filter(paths, lambda path: path LIKE 'public%'))), 0)::BIGINT
        AS null_metrics_count,
    valid_tweets - count(DISTINCT post.id) FILTER (is_valid) AS duplicate_count,
    coalesce(avg(post.like_count::HUGEINT + post.retweet_count) FILTER (is_valid), 0)
        AS avg_engagement,
    invalid_tweets = 0 AND duplicate_count = 0 AS passed
FROM landing_batches LEFT JOIN {{checked_records}} USING (batch_id)
GROUP BY batch_id
