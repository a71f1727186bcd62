"""Reusable column checks for building validation rules.

A check maps a value to a boolean column that is true if it passes, false if it fails and null if
the check doesn't apply. Only `required` rejects nulls. Checks combine with `&`, `|` and `~`, and
need no Spark session until they are applied.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_size,
    call_function,
    coalesce,
    forall,
    isnotnull,
    json_object_keys,
    lit,
    unix_micros,
    when,
)

from postloom.functions import formats, times
from postloom.functions.columns import ColumnOrName, as_column
from postloom.functions.json_values import is_json
from postloom.functions.text import full_match

Number = int | float | Decimal

STATUS_OK = "ok"
CUSTOM_ERROR_CODE = "value_error"


@dataclass(frozen=True)
class Check:
    """A validation check on a single value.

    `code` is a stable error code, `demand` describes the requirement (e.g. 'be positive') and
    `test` is the predicate.
    """

    code: str
    demand: str
    test: Callable[[Column], Column]

    def __call__(self, value: ColumnOrName) -> Column:
        return self.test(as_column(value))

    def __and__(self, other: "Check") -> "Check":
        return satisfies(
            f"{self.demand} and {other.demand}", lambda v: self(v) & other(v)
        )

    def __or__(self, other: "Check") -> "Check":
        return satisfies(
            f"{self.demand} or {other.demand}", lambda v: self(v) | other(v)
        )

    def __invert__(self) -> "Check":
        return satisfies(f"not {self.demand}", lambda v: ~self(v))

    @property
    def message(self) -> str:
        """The error message for a violation. It never includes the failing value."""
        return f"Must {self.demand}"

    def coded(self, code: str) -> "Check":
        """Return a copy of this check with a different error code."""
        return replace(self, code=code)

    def on(self, field: str) -> "Check":
        """Return a copy of this check bound to `field`, for cross-field rules."""
        return Check(self.code, f"have {field} {self.demand}", lambda _: self(field))

    def only_if(self, condition: "Check") -> "Check":
        """Return a copy of this check that is skipped unless `condition` is true."""
        return replace(self, test=lambda v: when(condition(v), self(v)))


def status(value: ColumnOrName, *checks: Check) -> Column:
    """Return the error code of the first check that `value` fails, or 'ok'."""
    return coalesce(
        *(when(~check(value), check.code) for check in checks), lit(STATUS_OK)
    )


def satisfies(requirement: str, predicate: Callable[[Column], Column]) -> Check:
    """Create a custom check. `predicate` may also reference other columns."""
    return Check(CUSTOM_ERROR_CODE, requirement, predicate)


def required() -> Check:
    """Require a non-null value."""
    return Check("missing", "be given", isnotnull)


def one_of(*allowed: str | Number | bool) -> Check:
    """Require one of the `allowed` values. For a lookup table, see `rules.unknown_values`."""
    allowed_text = ", ".join(map(repr, allowed))
    return Check(
        "literal_error", f"be one of {allowed_text}", lambda v: v.isin(*allowed)
    )


# Numbers


def greater_than(bound: Number) -> Check:
    """Require a value greater than `bound`."""
    return Check("greater_than", f"be greater than {bound}", lambda v: v > bound)


def at_least(bound: Number) -> Check:
    """Require a value greater than or equal to `bound`."""
    return Check("greater_than_equal", f"be at least {bound}", lambda v: v >= bound)


def less_than(bound: Number) -> Check:
    """Require a value less than `bound`."""
    return Check("less_than", f"be less than {bound}", lambda v: v < bound)


def at_most(bound: Number) -> Check:
    """Require a value less than or equal to `bound`."""
    return Check("less_than_equal", f"be at most {bound}", lambda v: v <= bound)


def multiple_of(divisor: Number) -> Check:
    """Require a multiple of `divisor`."""
    return Check(
        "multiple_of", f"be a multiple of {divisor}", lambda v: v % divisor == 0
    )


def finite() -> Check:
    """Require a finite number. NaN also fails, because Spark orders it above infinity."""
    return Check(
        "finite_number", "be a finite number", lambda v: F.abs(v) < float("inf")
    )


def decimal_text() -> Check:
    """Require a plain decimal string: an optional '-', digits and an optional fraction."""
    return matches(formats.DECIMAL_NUMBER, "be a decimal number").coded(
        "decimal_parsing"
    )


def max_decimal_places(places: int) -> Check:
    """Limit a decimal string to `places` decimal places, ignoring trailing zeros."""
    pattern = rf"[^.]*+(?:\.\d{{0,{places}}}0*+)?"
    return matches(pattern, f"have at most {places} decimals").coded(
        "decimal_max_places"
    )


def max_whole_digits(digits: int) -> Check:
    """Limit a decimal string to `digits` integer digits, ignoring leading zeros."""
    pattern = rf"-?0*+\d{{0,{digits}}}(?:\.\d*+)?"
    return matches(pattern, f"have at most {digits} whole digits").coded(
        "decimal_whole_digits"
    )


# Strings


def min_length(length: int) -> Check:
    """Require a string of at least `length` code points."""
    requirement = f"have a length of at least {length}"
    return Check("string_too_short", requirement, lambda v: F.length(v) >= length)


def max_length(length: int) -> Check:
    """Require a string of at most `length` code points."""
    requirement = f"have a length of at most {length}"
    return Check("string_too_long", requirement, lambda v: F.length(v) <= length)


def matches(pattern: str, requirement: str | None = None) -> Check:
    """Require the entire string to match a Java regular expression."""
    requirement = requirement or f"match {pattern}"
    return Check(
        "string_pattern_mismatch", requirement, lambda v: full_match(v, pattern)
    )


def contains(substring: str) -> Check:
    """Require the string to contain `substring`."""
    return satisfies(f"contain {substring!r}", lambda v: v.contains(substring))


def starts_with(prefix: str) -> Check:
    """Require the string to start with `prefix`."""
    return satisfies(f"start with {prefix!r}", lambda v: v.startswith(prefix))


def ends_with(suffix: str) -> Check:
    """Require the string to end with `suffix`."""
    return satisfies(f"end with {suffix!r}", lambda v: v.endswith(suffix))


# Arrays


def min_items(count: int) -> Check:
    """Require an array of at least `count` items."""
    return Check(
        "too_short", f"have at least {count} items", lambda v: array_size(v) >= count
    )


def max_items(count: int) -> Check:
    """Require an array of at most `count` items."""
    return Check(
        "too_long", f"have at most {count} items", lambda v: array_size(v) <= count
    )


def unique_items() -> Check:
    """Require an array with no duplicates, ignoring nulls."""

    def has_no_duplicates(items: Column) -> Column:
        non_null_items = array_compact(items)
        return array_size(array_distinct(non_null_items)) == array_size(non_null_items)

    return Check("unique_items", "hold no item twice", has_no_duplicates)


def each_item(check: Check) -> Check:
    """Require every array item to pass `check`."""
    return Check(
        check.code, f"have each item {check.demand}", lambda v: forall(v, check.test)
    )


# Timestamps


def zoned_time() -> Check:
    """Require a valid YYYY-MM-DDTHH:MM:SS[.mmm] timestamp followed by Z or a UTC offset."""
    return _parseable(
        "timezone_aware", "a real ISO 8601 time with a zone", times.instant
    )


def local_time() -> Check:
    """Require a valid YYYY-MM-DDTHH:MM:SS[.mmm] timestamp with no time zone."""
    return _parseable(
        "timezone_naive", "a real ISO 8601 time without a zone", times.local_instant
    )


def batch_time() -> Check:
    """Require a valid YYYY-MM-DD HH:MM:SS timestamp. Leading zeros are optional."""
    return _parseable(
        "datetime_parsing", "a real time YYYY-MM-DD HH:MM:SS", times.batch_instant
    )


def before(now: datetime) -> Check:
    """Require a timestamp earlier than `now`."""
    now_micros = times.to_epoch_micros(now)
    return Check(
        "datetime_past", "be in the past", lambda v: unix_micros(v) < now_micros
    )


def after(now: datetime) -> Check:
    """Require a timestamp later than `now`."""
    now_micros = times.to_epoch_micros(now)
    return Check(
        "datetime_future", "be in the future", lambda v: unix_micros(v) > now_micros
    )


# Formats


def email() -> Check:
    """Require an email address, either on its own or as 'Name <address>'."""
    return _parseable("email_parsing", "an e-mail address", formats.email_address)


def ip_address() -> Check:
    """Require an IPv4 or IPv6 address."""
    return _parseable("ip_any_address", "an IP address", formats.ip_version)


def uuid() -> Check:
    """Require a UUID, with or without hyphens."""
    return matches(formats.UUID, "be a UUID").coded("uuid_parsing")


def uuid_version(version: int) -> Check:
    """Require UUIDs to have the given version."""

    def has_version(text: Column) -> Column:
        return formats.uuid_version(formats.normalize_uuid(text)) == version

    return Check("uuid_version", f"be a UUID of version {version}", has_version)


def url() -> Check:
    """Require a well-formed URL."""
    return _parseable("url_parsing", "a well-formed web address", formats.url_parts)


def url_scheme(*schemes: str) -> Check:
    """Require the URL to use one of `schemes` (case-insensitive)."""
    pattern = rf"\A(?i:{'|'.join(schemes)})://"
    return Check(
        "url_scheme", f"use {' or '.join(schemes)}", lambda v: v.rlike(pattern)
    )


def json_text() -> Check:
    """Require the string to be exactly one standard JSON value."""
    return Check("json_invalid", "be one JSON value", is_json)


def only_keys(*allowed: str) -> Check:
    """Require a JSON object string to contain only the `allowed` keys."""

    def has_no_extra_keys(text: Column) -> Column:
        return array_size(array_except(json_object_keys(text), lit(list(allowed)))) == 0

    return Check("extra_forbidden", "have no unknown field", has_no_extra_keys)


def base64_text() -> Check:
    """Require a standard, padded base64 string."""
    return _parseable("base64_decode", "base64", formats.base64_length)


def byte_size() -> Check:
    """Require a byte size string such as '1.5 MB'."""
    return _parseable("byte_size", "a size in bytes", formats.byte_size)


def card_number() -> tuple[Check, ...]:
    """Return the payment card number checks in the order their failures are reported."""
    return (
        (min_length(12) & max_length(19)).coded("length"),
        matches(r"\d+", "hold only digits").coded("digits"),
        Check(
            "luhn",
            "have a correct check digit",
            lambda v: call_function("luhn_check", v),
        ),
        Check(
            "brand", "have a length that its brand issues", formats.length_suits_brand
        ),
    )


def _parseable(code: str, description: str, parse: Callable[[Column], Column]) -> Check:
    return Check(
        code, f"be {description}", lambda v: when(isnotnull(v), isnotnull(parse(v)))
    )
