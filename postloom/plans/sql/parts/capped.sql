-- The integer $1, or the largest of 64 bits if it is beyond that.
if($1 > 9223372036854775807, 9223372036854775807, $1)::BIGINT
