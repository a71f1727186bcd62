-- The instant of the ISO 8601 text $1 in microseconds since 1970, or null.
CASE WHEN regexp_full_match(
    $1,
    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
) AND $1 NOT LIKE '0000%' THEN
    epoch_us(try_cast(regexp_replace($1, '(Z|[+-]..:..)$', '') AS TIMESTAMP))
    - CASE WHEN $1 LIKE '%Z' THEN 0 ELSE
        60000000::BIGINT * if($1[-6] = '-', -1, 1)
        * (try_cast($1[-5:-4] AS INTEGER) * 60 + try_cast($1[-2:] AS INTEGER))
    END
END
