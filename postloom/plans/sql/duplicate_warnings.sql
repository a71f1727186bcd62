SELECT
    record_id,
    batch_id,
    post.id AS tweet_id,
    row_number() OVER arrivals AS occurrence,
    min(record_id) OVER arrivals AS first_record_id
FROM {{checked_records}}
WHERE is_valid
WINDOW arrivals AS (PARTITION BY batch_id, post.id ORDER BY record_id)
QUALIFY occurrence > 1
