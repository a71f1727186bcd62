WITH offered(precedence, origin, batch_date, batch_id, like_count) AS (
    SELECT 1, 'delivery', strftime({{batch_timestamp}}, '%Y-%m-%d'), batch_id, like_count
    FROM {{checked_flat_rows}} WHERE is_valid
    UNION ALL SELECT 2, 'history', batch_datetime[:10], batch_id, like_count FROM processed_posts
    UNION ALL SELECT 3, 'landing', batch_datetime[:10], batch_id, like_count
    FROM {{ingest_process_catalog}}
),
stored AS (FROM offered QUALIFY precedence = min(precedence) OVER (PARTITION BY batch_id))
SELECT
    batch_date,
    batch_id,
    origin,
    count(*) AS row_count,
    sum(like_count)::BIGINT AS total_likes,
    batch_date < '2026-06-04' AS expired
FROM stored
GROUP BY batch_date, batch_id, origin
