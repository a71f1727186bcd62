-- Aggregate: the exact mean of $1 to $2 decimals, halves away from zero.
sign(sum($1))
* ((abs({{total($1)}})::HUGEINT * 2 * (10 ** $2)::BIGINT + count($1)) // (2 * count($1))) / 10 ** $2
