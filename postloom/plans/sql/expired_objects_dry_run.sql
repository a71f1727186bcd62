SELECT object_key, size_bytes, age // 86400000000 AS age_days
FROM (
    SELECT *, epoch_us(TIMESTAMP '2026-07-04') - epoch_us(last_modified) AS age FROM stored_objects
)
WHERE starts_with(object_key, 'tweets/') AND age > 30 * 86400000000
