"""Validate incoming JSON records against the post schema.

Each record is parsed once. Every field is then read with its actual JSON type and validated, so
all of a record's errors are reported and a malformed record never fails the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    concat,
    exists,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from postloom.functions.columns import built_once, alias_columns
from postloom.functions.json_values import JsonValue
from postloom.operators.costly import with_pushdown_barrier
from postloom.operators.documents import RECORD, field, parse_records
from postloom.quality import checks
from postloom.quality.checks import Check
from postloom.quality.rules import MAX_QUOTED_LENGTH
from postloom.schemas import COUNT_COLUMNS, DEFAULT_LANG, NESTED_POST

MAX_COUNT = 10_000_000

STRING_CHECKS: dict[str, Sequence[Check]] = {
    "id": (checks.matches(r"\p{Nd}+", "hold only digits"), checks.min_length(10)),
    "text": (checks.min_length(1), checks.max_length(500)),
    "created_at": (checks.zoned_time().coded("datetime_parsing"),),
    "author_id": (),
    "username": (checks.min_length(1), checks.max_length(50)),
    "lang": (checks.matches(r"\p{L}{2,5}", "be a code of 2 to 5 letters"),),
}
COUNT_CHECKS = (checks.at_least(0), checks.at_most(MAX_COUNT))

METRICS = "public_metrics"

# Placeholder for a field name or post ID that can't be determined from the record.
UNKNOWN = "unknown"

# Errors are encoded as "code:message" strings until they are formatted for reporting.
MISSING_ERROR = "missing:Must be given"
OBJECT_TYPE_ERROR = "dict_type:Must be a JSON object"
ARRAY_TYPE_ERROR = "list_type:Must be an array"
STRING_TYPE_ERROR = "string_type:Must be a string"
INT_PARSING_ERROR = "int_parsing:Must be a whole number that fits 64 bits"
EMPTY_TAG_ERROR = "value_error:Must hold no empty hashtag"


def check_records(records_df: DataFrame) -> DataFrame:
    """Parse the JSON string in `payload` and validate it with `check_parsed`."""
    return check_parsed(parse_records(records_df, "payload", NESTED_POST.names))


def check_parsed(parsed_df: DataFrame) -> DataFrame:
    """Replace the parsed `record` column with the post fields, `faults` and `is_valid`.

    Counts become integers, `lang` is lowercased, defaults are filled and unknown fields dropped.
    Values of the wrong type become null. `faults` lists the validation errors in field order.
    """
    passthrough_columns = [name for name in parsed_df.columns if name != RECORD]
    typed_df = parsed_df.select("*", *typed_fields(DEFAULT_LANG))
    evaluated_df = typed_df.withColumn("_faults", array(*_errors_by_path().values()))
    checked_df = with_pushdown_barrier(
        evaluated_df, *STRING_CHECKS, *COUNT_COLUMNS, "hashtags", "_faults"
    )
    return checked_df.select(*passthrough_columns, *_result_columns())


@built_once
def typed_fields(absent_lang: str | None) -> list[Column]:
    """Extract a parsed post's strings, counts and hashtags, with null for type mismatches."""
    fields = {name: field(name).string() for name in STRING_CHECKS}
    fields |= {name: field(METRICS)[name].lax_integer() for name in COUNT_COLUMNS}
    lang, tags = field("lang"), field("hashtags")
    fields["lang"] = when(lang.is_present(), lang.string()).otherwise(absent_lang)
    fields["hashtags"] = when(tags.is_present(), tags.strings()).otherwise(array())
    return alias_columns(**fields)


def valid_posts(checked_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Return the valid records, selecting `keep_columns` followed by the nested post fields."""
    return checked_df.filter("is_valid").select(*keep_columns, *NESTED_POST.names)


def failed_fields() -> Column:
    """Return a checked record's failed top-level fields as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct("faults.field")), ",")


def violations(checked_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per validation error, with `keep_columns` and the post ID."""
    tweet_id = coalesce("id", lit(UNKNOWN)).alias("tweet_id")
    return checked_df.filter("NOT is_valid").select(
        *keep_columns, tweet_id, inline_outer("faults")
    )


@built_once
def _errors_by_path() -> dict[str, Column]:
    """Map each field path to its error or null. Children of a missing object report no errors."""
    has_record = isnotnull(RECORD)
    metrics = field(METRICS)
    errors = {UNKNOWN: when(~has_record, OBJECT_TYPE_ERROR)}
    for name, field_checks in STRING_CHECKS.items():
        type_error = _type_error(has_record, field(name), STRING_TYPE_ERROR)
        errors[name] = _first_error(name, type_error, field_checks)
    lacks_metrics_object = isnull(COUNT_COLUMNS[0]) & has_record & ~metrics.is_object()
    errors[METRICS] = _type_error(lacks_metrics_object, metrics, OBJECT_TYPE_ERROR)
    for name in COUNT_COLUMNS:
        type_error = _type_error(metrics.is_object(), metrics[name], INT_PARSING_ERROR)
        errors[f"{METRICS}.{name}"] = _first_error(name, type_error, COUNT_CHECKS)
    errors["hashtags"] = (
        when(isnull("hashtags"), ARRAY_TYPE_ERROR)
        .when(exists("hashtags", isnull), STRING_TYPE_ERROR)
        .when(array_contains("hashtags", ""), EMPTY_TAG_ERROR)
    )
    return errors


def _type_error(condition: Column, value: JsonValue, mismatch_error: str) -> Column:
    return when(
        condition, when(value.is_present(), mismatch_error).otherwise(MISSING_ERROR)
    )


def _first_error(
    name: str, type_error: Column, field_checks: Sequence[Check]
) -> Column:
    error = when(isnull(name), type_error)
    for check in field_checks:
        error = error.when(~check(name), f"{check.code}:{check.message}")
    return error


@built_once
def _result_columns() -> list[Column]:
    fields = {name: name for name in NESTED_POST.names}
    fields |= {"lang": lower("lang"), METRICS: struct(*COUNT_COLUMNS)}
    is_valid = isnull(array_max("_faults"))
    errors = when(is_valid, array()).otherwise(_format_errors())
    return alias_columns(**fields, faults=errors, is_valid=is_valid)


def _format_errors() -> Column:
    """Convert `_faults` to an array of error structs, with one entry per non-string hashtag."""

    def build_field_error(path: Column, error: Column) -> Column:
        is_reported_per_item = (path == "hashtags") & (error == STRING_TYPE_ERROR)
        return struct(
            *alias_columns(path=path, fault=when(~is_reported_per_item, error))
        )

    def build_tag_error(tag: Column, index: Column) -> Column:
        path = concat(lit("hashtags."), index.cast("string"))
        return struct(
            *alias_columns(path=path, fault=when(tag.isNull(), STRING_TYPE_ERROR))
        )

    def format_error(entry: Column) -> Column:
        field_name = substring_index(entry.path, ".", 1)
        value = coalesce(
            *(
                when(field_name == name, field(name).variant())
                for name in NESTED_POST.names
            )
        )
        display_value = coalesce(
            JsonValue(value).rendering(), when(field_name != UNKNOWN, "N/A")
        )
        details = alias_columns(
            field=field_name,
            path=entry.path,
            error_code=substring_index(entry.fault, ":", 1),
            error_message=regexp_replace(entry.fault, "^[^:]*:", ""),
            raw_value=substring(display_value, 1, MAX_QUOTED_LENGTH),
        )
        return struct(*details)

    field_errors = zip_with(lit(list(_errors_by_path())), "_faults", build_field_error)
    tag_errors = transform(coalesce("hashtags", array()), build_tag_error)
    return transform(
        F.filter(concat(field_errors, tag_errors), lambda e: e.fault.isNotNull()),
        format_error,
    )
