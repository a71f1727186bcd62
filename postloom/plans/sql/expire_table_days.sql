SELECT
    batch_date,
    batch_date < '2026-06-04' AS expired,
    count(*) AS rows_before,
    count(*) AS rows_after_dry_run,
    count(*) FILTER (batch_date >= '2026-06-04') AS rows_after
FROM (SELECT substr(batch_datetime, 1, 10) AS batch_date FROM processed_posts)
GROUP BY batch_date
