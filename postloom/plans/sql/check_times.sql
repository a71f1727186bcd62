WITH moments AS (
    SELECT
        *,
        {{instant_micros(signed_up)}} AS zoned,
        coalesce(zoned, {{instant_micros(as_utc)}}) // 1000 AS signed_millis,
        last_seen BETWEEN -20000000000 AND 20000000000 AS in_seconds,
        last_seen * if(in_seconds, 1000, 1) AS seen_millis
    FROM (SELECT *, signed_up || 'Z' AS as_utc FROM account_records)
)
SELECT
    record_id,
    CASE
        WHEN signed_up IS NULL THEN 'missing'
        WHEN signed_millis IS NULL THEN 'invalid'
        WHEN zoned IS NULL THEN 'naive'
        ELSE 'aware'
    END AS zone_status,
    {{utc_millis_text(signed_millis)}} AS signed_up_utc,
    ['past', 'now', 'future'][sign(signed_millis - epoch_ms(TIMESTAMP '2026-07-04')) + 2] AS tense,
    CASE in_seconds WHEN true THEN 'seconds' WHEN false THEN 'milliseconds' END AS last_seen_unit,
    {{utc_millis_text(seen_millis)}} AS last_seen_utc
FROM moments
