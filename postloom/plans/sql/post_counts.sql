WITH made AS (SELECT make_timestamp({{instant_micros(created_at)}}) AS at_utc FROM processed_posts)
SELECT
    count(*) FILTER (at_utc >= '2026-07-03' AND at_utc < '2026-07-04') AS last_day,
    count(*) FILTER (at_utc >= '2026-06-27' AND at_utc < '2026-07-04') AS last_7_days,
    count(*) FILTER (at_utc >= '2026-06-04' AND at_utc < '2026-07-04') AS last_30_days,
    count(*) AS all_time
FROM made
