-- The Unix milliseconds $1 as UTC text, or null outside the years 1 to 9999.
strftime(
    epoch_ms(CASE WHEN $1 BETWEEN -62135596800000 AND 253402300799999 THEN $1 END),
    '%Y-%m-%d %H:%M:%S.%g'
)
