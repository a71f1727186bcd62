WITH counts AS (
    SELECT
        date_trunc('hour', make_timestamp({{instant_micros(created_at)}})) AS start,
        count(*) AS n
    FROM processed_posts
    GROUP BY ALL
),
hours AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 HOUR)) AS start FROM counts
)
SELECT strftime(start, '%Y-%m-%dT%H') AS hour, coalesce(n, 0) AS tweet_count
FROM hours LEFT JOIN counts USING (start)
WHERE coalesce(n, 0) < 10
