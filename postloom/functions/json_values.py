"""Strict JSON parsing and typed accessors that avoid implicit type coercion.

A cast coerces 7 to '7' and 5.5 to 5, and can't distinguish a missing key from a null. Validation
needs those distinctions, so each accessor returns null unless the value has the expected type.

Spark parses numbers with an exponent or more than 38 digits as doubles. A fractional part that a
double can't represent, as in 1e-400, is lost before validation runs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    schema_of_variant,
    try_variant_get,
    when,
    xxhash64,
)

from postloom.functions.columns import ColumnOrName
from postloom.functions.text import full_match

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def wrap_with_checksum(
    text: ColumnOrName, prefix: str = "", suffix: str = ""
) -> Column:
    """Build a JSON array of `text` and its checksum, wrapping the latter in `prefix` and `suffix`.

    Spark's parsers ignore trailing content after the first value. This array parses with the
    checksum in its second element only if `text` is exactly one JSON value.
    """
    checksum = xxhash64(text).cast("string")
    return concat(lit("["), text, lit(f",{prefix}"), checksum, lit(f"{suffix}]"))


def checksum_matches(checksum: Column, text: ColumnOrName) -> Column:
    """Check whether the `checksum` parsed from `wrap_with_checksum(text)` is the hash of `text`."""
    return checksum.try_cast("bigint").eqNullSafe(xxhash64(text))


def is_json(text: ColumnOrName) -> Column:
    """Check whether `text` is exactly one standard JSON value of any type; null for null input."""
    items = from_json(wrap_with_checksum(text), "array<string>", STRICT_JSON_OPTIONS)
    return when(isnotnull(text), checksum_matches(get(items, 1), text))


@dataclass(frozen=True)
class JsonValue:
    """Typed accessor for the value at `path` in a VARIANT column."""

    document: Column
    path: str = "$"

    def __getitem__(self, key: str) -> "JsonValue":
        """Return the field `key`. Use dot notation for nested fields."""
        return JsonValue(self.document, f"{self.path}.{key}")

    def first_of(self, keys: Sequence[str]) -> "JsonValue":
        """Return the value of the first key that exists, even if it is JSON null."""
        return JsonValue(coalesce(*(self[key].variant() for key in keys)))

    def variant(self) -> Column:
        """Return the value as a VARIANT, which is SQL null only if the path is missing."""
        return self.document if self.path == "$" else self._as("variant")

    def is_present(self) -> Column:
        """Check whether the path exists, even if its value is JSON null."""
        return self.variant().isNotNull()

    def is_object(self) -> Column:
        """Check whether the value is an object."""
        return self._as("struct<>").isNotNull()

    def is_number(self) -> Column:
        """Check whether the value has a numeric type; null if the path is missing."""
        return self._kind().rlike("^(BIGINT|DECIMAL|DOUBLE)")

    def string(self) -> Column:
        """Return the value if it is a string, the only JSON type that casts to binary."""
        return self._as("binary").cast("string")

    def strings(self) -> Column:
        """Return an array's elements, replacing non-string elements with null."""
        return self._as("array<binary>").cast("array<string>")

    def elements(self) -> Column:
        """Return the elements as variants if the value is an array."""
        return self._as("array<variant>")

    def members(self) -> Column:
        """Return a map from key to variant if the value is an object."""
        return self._as("map<string,variant>")

    def keys(self) -> Column:
        """Return the keys if the value is an object."""
        return map_keys(self.members())

    def record(self, fields: Sequence[str]) -> Column:
        """Extract an object's `fields` as a struct of variants, with null for missing fields."""
        return self._as(f"struct<{variant_fields(fields)}>")

    def rendering(self) -> Column:
        """Return strings unchanged and other values as JSON text; null if the path is missing."""
        return coalesce(self._as("string"), when(self.is_present(), "null"))

    def strict_integer(self) -> Column:
        """Return the value if it is a 64-bit integer written without a fraction or exponent."""
        return when(self._kind() == "BIGINT", self._as("bigint"))

    def whole_number(self) -> Column:
        """Return the value if it is a 64-bit integer in any numeric notation (5, 5.0, 5e0)."""
        return self._integer_unless_cut()

    def lax_integer(self) -> Column:
        """Coerce a whole number, a string of ASCII digits or a boolean (1 or 0) to an integer."""
        text = self._as("string")
        parsed_digits = when(full_match(text, r"\d+"), text.try_cast("bigint"))
        return parsed_digits.otherwise(self._integer_unless_cut("true", "false"))

    def _integer_unless_cut(self, *allowed_literals: str) -> Column:
        """Cast a non-string to bigint if that is lossless or the value is in `allowed_literals`."""
        integer = self._as("bigint")
        # At magnitudes of 2^53 and above, parsing as a double may round to a different integer.
        as_double = when(integer.between(1 - 2**53, 2**53 - 1), integer.cast("double"))
        accepted_strings = (
            integer.cast("string"),
            as_double.cast("string"),
            "-0.0",
            *allowed_literals,
        )
        is_convertible = self._as("string").isin(*accepted_strings)
        return when(self.string().isNull() & is_convertible, integer)

    def _as(self, data_type: str) -> Column:
        return try_variant_get(self.document, self.path, data_type)

    def _kind(self) -> Column:
        return schema_of_variant(self.variant())


def variant_fields(names: Sequence[str]) -> str:
    """Build a struct's DDL field list with one VARIANT field per name."""
    return ", ".join(f"`{name}`: variant" for name in names)
