-- The text $1 without outer Unicode white space.
regexp_replace($1, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
