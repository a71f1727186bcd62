WITH sound AS (SELECT * FROM {{checked_flat_rows}} WHERE is_valid)
SELECT
    tweet_id, batch_id, 'zero_engagement' AS warning,
    'Tweet ' || tweet_id || ' has zero engagement' AS message
FROM sound WHERE like_count::HUGEINT + retweet_count + reply_count + quote_count = 0
UNION ALL
SELECT
    tweet_id, batch_id, 'quote_gt_reply',
    'Tweet ' || tweet_id || ': quote_count > reply_count (unusual)'
FROM sound WHERE quote_count > reply_count
