WITH delivery AS (SELECT batch_id, like_count FROM {{checked_flat_rows}} WHERE is_valid),
result AS (
    SELECT batch_id, like_count, 'kept' AS action
    FROM processed_posts ANTI JOIN delivery USING (batch_id)
    UNION ALL
    SELECT *, if(batch_id IN (SELECT batch_id FROM processed_posts), 'replaced', 'added')
    FROM delivery
)
SELECT batch_id, action, count(*) AS row_count, sum(like_count)::BIGINT AS total_likes
FROM result
GROUP BY ALL
