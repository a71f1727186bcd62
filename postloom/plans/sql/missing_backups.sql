WITH data_files AS (
    SELECT 'tweets' AS layout, object_key[8:-9] AS stem, size_bytes AS parquet_bytes
    FROM stored_objects WHERE object_key LIKE 'tweets/%.parquet'
    UNION ALL
    SELECT 'processed', object_key[11:-9], size_bytes
    FROM stored_objects WHERE object_key LIKE 'processed/%.parquet'
),
twins AS (
    SELECT 'tweets' AS layout, object_key[12:-6] AS stem, size_bytes AS json_bytes
    FROM stored_objects WHERE object_key LIKE 'tweets-raw/%.json'
    UNION ALL
    SELECT 'processed', object_key[5:-6], size_bytes
    FROM stored_objects WHERE object_key LIKE 'raw/%.json'
)
SELECT layout, stem, CASE
    WHEN parquet_bytes IS NULL THEN 'missing_parquet'
    WHEN json_bytes IS NULL THEN 'missing_json'
    WHEN parquet_bytes = 0 THEN 'empty_parquet'
    WHEN json_bytes = 0 THEN 'empty_json'
END AS problem, parquet_bytes, json_bytes
FROM data_files FULL JOIN twins USING (layout, stem)
WHERE problem IS NOT NULL
