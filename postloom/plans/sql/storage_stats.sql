SELECT
    if(contains(object_key, '/'), split_part(object_key, '/', 1), '') AS zone,
    count(*) AS object_count,
    sum(size_bytes)::BIGINT AS total_size_bytes,
    sum(size_bytes) / 1048576 AS total_size_mb,
    sum(size_bytes) / 1073741824 AS total_size_gb
FROM stored_objects
GROUP BY ALL
