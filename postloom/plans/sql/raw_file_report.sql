WITH counts AS (
    SELECT raw_key, count(*) FILTER (can_store) AS good, count(*) FILTER (NOT can_store) AS bad
    FROM {{storable_elements}}
    GROUP BY raw_key
)
SELECT raw_key, batch_id, CASE
    WHEN json_type(if(json_valid(body), body, 'null')) <> 'ARRAY' THEN 'unreadable'
    WHEN good > 0 THEN 'success'
    ELSE 'clean_failed'
END AS status, coalesce(good, 0) AS stored_rows, coalesce(bad, 0) AS rejected_rows
FROM raw_files LEFT JOIN counts USING (raw_key)
