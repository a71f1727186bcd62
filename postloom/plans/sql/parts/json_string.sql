-- The value at the path $1 of `doc`, if it is a string.
CASE WHEN json_type(doc, $1) = 'VARCHAR' THEN json_extract_string(doc, $1) END
