SELECT
    batch_id,
    total_tweets,
    valid_tweets,
    valid_tweets / greatest(total_tweets, 1) AS valid_rate,
    status <> 'gate_failed' AS passed
FROM {{batch_outcomes}}
