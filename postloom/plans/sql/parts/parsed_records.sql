SELECT record_id, batch_id, CASE WHEN json_valid(payload) THEN payload END AS doc
FROM landing_records
