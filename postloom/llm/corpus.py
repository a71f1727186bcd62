"""Helpers for reading corpus tables, building row keys, assigning folds and selecting documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    make_valid_utf8,
    row_number,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from postloom.functions.columns import ColumnOrName, alias_columns
from postloom.sources.inputs import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def doc_id_ddl(docs: DataFrame) -> str:
    """Return the DDL column definition for `doc_id`, using its type in `docs`."""
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by ''."""
    return coalesce("text", lit(""))


def valid_utf8_text() -> Column:
    """Return the full text, substituting the replacement character for invalid UTF-8 bytes."""
    return make_valid_utf8(text_or_empty())


def text_digest() -> Column:
    """Return the SHA-256 hex digest of the text."""
    return sha2(text_or_empty(), 256)


def short_digest(value: ColumnOrName) -> Column:
    """Return the first 16 bytes of a value's SHA-256 digest.

    The result is non-nullable, so a join on it doesn't recompute the hash for a null check.
    """
    return coalesce(unhex(substring(sha2(value, 256), 1, 32)), lit(b""))


def row_key(digest: ColumnOrName) -> Column:
    """Build a null-safe row key from `doc_id` and the text `digest`."""
    return short_digest(concat_ws(":", "doc_id", digest))


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether CRC-32(`doc_id` as a string) % `num_folds` is `fold`. Null ids hash as ''."""
    return crc32(concat_ws("", "doc_id")) % num_folds == fold


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Select one row of `docs` for each `row_key` in the `key` column of `keys`.

    Ties between rows with the same id and text are broken by a hash of the other columns.
    """
    keyed_docs = docs.select(
        *alias_columns(key=row_key(text_digest()), row=struct("*"))
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.hash(to_json(col("row").dropFields("text")))
    )
    ranked_docs = keyed_docs.join(keys, "key", "left_semi").withColumn(
        "twin", row_number().over(dedup_window)
    )
    return ranked_docs.filter("twin = 1").select("row.*")
