SELECT
    batch_id,
    count(*) AS total_tweets,
    count(*) FILTER (is_valid) AS valid_tweets,
    count(*) FILTER (NOT is_valid) AS invalid_tweets,
    sum(len(failed))::BIGINT AS error_count,
    count(*) FILTER (text IS NULL) AS null_text_count,
    count(*) FILTER (is_valid AND (
        like_count::HUGEINT + retweet_count + reply_count + quote_count = 0
        OR quote_count > reply_count
    )) AS warning_count,
    invalid_tweets = 0 AS passed,
    valid_tweets > 0 AS can_store
FROM {{checked_flat_rows}}
GROUP BY batch_id
