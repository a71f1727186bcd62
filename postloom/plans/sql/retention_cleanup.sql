WITH marked AS (
    SELECT
        size_bytes,
        starts_with(object_key, 'tweets/') AS managed,
        object_key IN (SELECT object_key FROM {{expired_objects_dry_run}}) AS expired
    FROM stored_objects
)
SELECT
    count(*) FILTER (managed) AS objects_before,
    coalesce(sum(size_bytes) FILTER (managed), 0)::BIGINT AS bytes_before,
    count(*) FILTER (expired) AS deleted_count,
    coalesce(sum(size_bytes) FILTER (expired), 0)::BIGINT AS deleted_size_bytes,
    deleted_size_bytes / 1048576 AS deleted_size_mb,
    objects_before - deleted_count AS objects_after,
    bytes_before - deleted_size_bytes AS bytes_after,
    count(*) FILTER (NOT managed) AS unmanaged_objects
FROM marked
