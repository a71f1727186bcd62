-- One row per element of each raw file that is a JSON array.
WITH files AS MATERIALIZED (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS content FROM raw_files
),
elements AS MATERIALIZED (
    SELECT * EXCLUDE (content), unnest(json_extract(content, '$[*]')) AS doc
    FROM files WHERE json_type(content) = 'ARRAY'
),
typed AS MATERIALIZED (SELECT *, {{post_fields}} AS post FROM elements)
SELECT *, len({{failing_paths}}) = 0 AS is_valid FROM typed
