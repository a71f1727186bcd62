-- `batch_datetime` as a timestamp if it is a real time, with or without leading zeros.
CASE WHEN regexp_full_match(batch_datetime, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
    AND batch_datetime NOT LIKE '0000%'
    THEN try_strptime(batch_datetime, '%Y-%m-%d %H:%M:%S')
END
