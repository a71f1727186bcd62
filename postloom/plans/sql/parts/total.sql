-- Aggregate: the sum of $1, as far as it fits 64 bits.
{{capped(sum($1))}}
