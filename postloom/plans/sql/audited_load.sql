SELECT
    batch_id, 'raw' AS stage, total_tweets, valid_tweets, error_count,
    duplicate_count AS duplicate_warnings, 0::BIGINT AS zero_warnings, 0::BIGINT AS quote_warnings,
    passed
FROM {{batch_quality_report}}
UNION ALL
SELECT
    batch_id,
    'flat',
    count(*),
    count(*) FILTER (status = 'success'),
    count(*) FILTER (status <> 'success'),
    0,
    count(*) FILTER (
        status = 'success'
        AND post.like_count + post.retweet_count + post.reply_count + post.quote_count = 0
    ),
    count(*) FILTER (status = 'success' AND post.quote_count > post.reply_count),
    bool_and(status = 'success')
FROM {{checked_records}} JOIN {{batch_outcomes}} USING (batch_id)
WHERE is_valid AND status <> 'gate_failed'
GROUP BY batch_id
