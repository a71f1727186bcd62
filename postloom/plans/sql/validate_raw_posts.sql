SELECT record_id, batch_id, is_valid, coalesce(array_to_string(
    list_sort(list_distinct(list_transform(paths, lambda path: split_part(path, '.', 1)))), ','
), '') AS failed_fields
FROM {{checked_records}}
