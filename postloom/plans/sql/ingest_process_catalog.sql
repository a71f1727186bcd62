SELECT
    * EXCLUDE (record_id),
    batch_datetime[1:4] AS year, batch_datetime[6:7] AS month, batch_datetime[9:10] AS day
FROM {{stream_ingest}}
WHERE batch_id IN (SELECT batch_id FROM {{batch_outcomes}} WHERE status = 'success')
