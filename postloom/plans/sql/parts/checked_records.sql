WITH typed AS MATERIALIZED (SELECT *, {{post_fields}} AS post FROM {{parsed_records}}),
judged AS MATERIALIZED (SELECT *, {{failing_paths}} AS paths FROM typed)
SELECT *, len(paths) = 0 AS is_valid FROM judged
