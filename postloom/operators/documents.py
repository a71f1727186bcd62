"""Strictly parse JSON string columns, once per row.

Duplicate keys resolve to the last value. This requires a session setting, which these parsers
enable and never restore, because Spark reads it only at query execution time.

Spark's parser limits apply: 998 levels of nesting, 50,000 characters per key and 1,000 digits per
number. Input exceeding these limits is reported as unparsable, never silently dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    try_parse_json,
    when,
)

from postloom.functions.json_values import (
    STRICT_JSON_OPTIONS,
    JsonValue,
    checksum_matches,
    wrap_with_checksum,
    variant_fields,
)
from postloom.operators.costly import with_pushdown_barrier

DOCUMENT = "document"
RECORD = "record"


def document() -> JsonValue:
    """Return the parsed value that `parse_objects` or `explode_arrays` adds to each row."""
    return JsonValue(col(DOCUMENT))


def field(name: str) -> JsonValue:
    """Return a field of the record that `parse_records` or `explode_arrays` adds to each row."""
    return JsonValue(col(f"{RECORD}.{name}"))


def parse_objects(df: DataFrame, json_col: str) -> DataFrame:
    """Keep rows whose `json_col` is exactly one JSON object, parsed into the VARIANT `document`."""
    _allow_duplicate_keys(df.sparkSession)
    value, checksum = (
        JsonValue(col("_sealed"), f"$.items[{n}]").variant() for n in (0, 1)
    )
    parsed = df.withColumn(
        "_sealed", try_parse_json(_wrap_in_object(wrap_with_checksum(json_col)))
    ).select(
        *df.columns, when(checksum_matches(checksum, json_col), value).alias(DOCUMENT)
    )
    return with_pushdown_barrier(parsed, DOCUMENT).filter(document().is_object())


def parse_records(df: DataFrame, json_col: str, fields: Sequence[str]) -> DataFrame:
    """Add `record`, a struct of `fields` as variants, null unless `json_col` is one JSON object.

    When the fields are known in advance, this is faster than looking each one up in a `document`.
    """
    record_type = f"struct<{variant_fields(fields)}>"
    parsed = _parse_as(
        df, wrap_with_checksum(json_col, f'{{"{fields[0]}":', "}"), record_type
    )
    value = _extract_if_intact(json_col, lambda checksum_item: checksum_item[fields[0]])
    return parsed.select(*df.columns, value.alias(RECORD))


def explode_arrays(files: DataFrame, json_col: str, fields: Sequence[str]) -> DataFrame:
    """Explode the JSON array in `json_col` into rows of `element_index`, `document` and `record`.

    A file without elements keeps one row with a null index, so that it can still be reported;
    `is_array` distinguishes an empty array from input that is not a valid array.
    """
    other_columns = [name for name in files.columns if name != json_col]
    parsed = _parse_as(files, wrap_with_checksum(json_col, "[", "]"), "array<variant>")
    arrays = parsed.select(
        *other_columns,
        _extract_if_intact(json_col, lambda checksum_item: get(checksum_item, 0)).alias(
            "_all"
        ),
    )
    elements = posexplode_outer("_all").alias("element_index", DOCUMENT)
    flagged = arrays.withColumn("is_array", isnotnull("_all"))
    return flagged.select(*other_columns, "is_array", elements).withColumn(
        RECORD, document().record(fields)
    )


def _allow_duplicate_keys(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_as(df: DataFrame, checksummed_json: Column, item_type: str) -> DataFrame:
    # `from_json` skips a malformed field and continues. It reports this only in the corrupt-record
    # column, which requires a top-level object.
    _allow_duplicate_keys(df.sparkSession)
    schema = f"items array<{item_type}>, broken string"
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "broken"}
    return df.withColumn(
        "_sealed", from_json(_wrap_in_object(checksummed_json), schema, options)
    )


def _wrap_in_object(checksummed_json: Column) -> Column:
    return concat(lit('{"items":'), checksummed_json, lit("}"))


def _extract_if_intact(
    json_col: str, get_checksum: Callable[[Column], Column]
) -> Column:
    payload = get("_sealed.items", 0)
    checksum_item = get("_sealed.items", 1)
    return when(
        isnull("_sealed.broken")
        & checksum_matches(get_checksum(checksum_item), json_col),
        payload,
    )
