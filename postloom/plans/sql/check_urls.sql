WITH parsed AS (
    SELECT record_id, website, regexp_extract(
        website,
        '^([A-Za-z]+)://(?:[^/?#@]*@)?([A-Za-z0-9.-]+|\[[0-9A-Fa-f:]+\])(?::(\d+))?(?:[/?#].*)?$',
        ['scheme', 'host', 'port']
    ) AS url
    FROM account_records
),
judged AS (
    SELECT *, CASE
        WHEN website IS NULL THEN 'missing'
        WHEN length(website) > 2083 THEN 'url_too_long'
        WHEN url.scheme = '' OR try_cast(url.port AS DOUBLE) > 65535
            OR regexp_matches(website, '[\pZ\t-\r\x{85}]') THEN 'url_parsing'
        WHEN lower(url.scheme) NOT IN ('http', 'https') THEN 'url_scheme'
        ELSE 'ok'
    END AS status
    FROM parsed
)
SELECT
    record_id,
    status,
    if(status = 'ok', lower(url.scheme), NULL) AS scheme,
    if(status = 'ok', lower(url.host), NULL) AS host,
    if(status = 'ok', coalesce(try_cast(url.port AS INTEGER), if(scheme = 'http', 80, 443)), NULL)
        AS port
FROM judged
