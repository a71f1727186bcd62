WITH runs AS (
    SELECT time_bucket(INTERVAL 6 HOURS, {{batch_timestamp}}) AS slot, count(*) AS n
    FROM processed_posts
    GROUP BY ALL
),
due AS (SELECT unnest(range(min(slot), TIMESTAMP '2026-07-04', INTERVAL 6 HOURS)) AS slot FROM runs)
SELECT
    slot::DATE AS run_date,
    count(*) AS runs_due,
    count(*) FILTER (n IS NULL) AS runs_missed,
    coalesce(sum(n), 0)::BIGINT AS stored_rows
FROM due LEFT JOIN runs USING (slot)
GROUP BY ALL
