SELECT * EXCLUDE (failed), coalesce(array_to_string(failed, ','), '') AS failed_fields
FROM {{checked_flat_rows}}
