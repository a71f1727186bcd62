-- The value at the path $1 of `doc`, if it is a whole number, a string of digits or a boolean.
CASE
    WHEN json_type(doc, $1) = 'BOOLEAN' THEN (json_extract_string(doc, $1) = 'true')::BIGINT
    WHEN regexp_full_match(json_extract(doc, $1)::VARCHAR, '"\d+"|-?\d+(\.0+)?')
        THEN try_cast(json_extract_string(doc, $1) AS BIGINT)
END
