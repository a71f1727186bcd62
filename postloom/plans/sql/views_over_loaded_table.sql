WITH offered AS (
    SELECT 1 AS load_number, * FROM processed_posts
    UNION ALL BY NAME SELECT 2 AS load_number, * FROM {{process_raw_zone}}
    UNION ALL BY NAME SELECT 3 AS load_number, * FROM {{ingest_process_catalog}}
),
stored AS MATERIALIZED (
    FROM offered QUALIFY load_number = min(load_number) OVER (PARTITION BY batch_id)
)
FROM {{views_after_load(1)}}
UNION ALL FROM {{views_after_load(2)}}
UNION ALL FROM {{views_after_load(3)}}
