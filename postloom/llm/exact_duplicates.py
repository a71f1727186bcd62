"""Find exact duplicate texts by comparing chunk manifests (ordered lists of chunk identifiers).

Texts are split with content-defined chunking, and each chunk is shuffled once for a byte-for-byte
check for fingerprint collisions. After that only manifests are shuffled, at about 1% of the text
size. Results are exact: different chunks that share a fingerprint get different identifiers.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_set,
    count_if,
    decode,
    explode,
    expr,
    get,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from postloom.functions.columns import alias_columns
from postloom.llm.corpus import select_rows_by_key, row_key, text_digest, text_or_empty
from postloom.llm.workspace import Store, workspace
from postloom.session import reliable_checkpoint

# A chunk can end after a full stop or a line break, or after 1,024 bytes without either.
SENTENCE = r"(?s)[^.\n]{0,1023}."

Fingerprint = Callable[[Column], Column]


def split_content_chunks(docs: DataFrame, sentences_per_chunk: int = 16) -> DataFrame:
    """Split texts into one row per chunk: `doc_id`, `text_sha256`, 0-based `position` and `chunk`.

    Each sentence's hash determines whether it ends a chunk, so an edit affects only nearby chunks.
    Chunks hold one Latin-1 character per byte. An empty text yields one empty chunk.
    """
    latin1_text = decode(text_or_empty().cast("binary"), "ISO-8859-1")
    sentences = col("sentences")
    chunk_ends = col("ends")

    def mark_chunk_end(sentence: Column, index: Column) -> Column:
        is_boundary = xxhash64(sentence) % sentences_per_chunk == 0
        return when(is_boundary | (index + 1 == size(sentences)), index + 1)

    def build_chunk(end: Column, index: Column) -> Column:
        start = zeroifnull(get(chunk_ends, index - 1))
        return array_join(F.slice(sentences, start + 1, end - start), "")

    extracted_sentences = regexp_extract_all(latin1_text, lit(SENTENCE), 0)
    return (
        docs.select(
            "doc_id",
            *alias_columns(text_sha256=text_digest(), sentences=extracted_sentences)
        )
        .withColumn("ends", array_compact(transform(sentences, mark_chunk_end)))
        .select(
            "doc_id",
            "text_sha256",
            posexplode_outer(transform(chunk_ends, build_chunk)),
        )
        .selectExpr(
            "doc_id", "text_sha256", "nvl(pos, 0) AS position", "nvl(col, '') AS chunk"
        )
    )


def find_exact_duplicates(
    docs: DataFrame, sentences_per_chunk: int = 16, fingerprint: Fingerprint = xxhash64
) -> DataFrame:
    """Flag duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` per row.

    Texts are compared without normalisation, treating null as empty. Exactly one row per group is
    `kept`, even if ids repeat: the one with the largest id, where null sorts lowest.
    """
    chunks = split_content_chunks(docs, sentences_per_chunk)
    with workspace(docs.sparkSession) as store:
        manifests = store(
            _build_chunk_manifests(_fingerprint_chunks(chunks, fingerprint, store))
        )
        group_aggs = alias_columns(keep_id=F.max("doc_id"), group_size=F.sum("repeats"))
        with_group_stats = manifests.join(
            store(manifests.groupBy("recipe").agg(*group_aggs)), "recipe"
        )
        exploded = with_group_stats.withColumn(
            "repeat", explode(sequence(lit(1), "repeats"))
        )
        is_kept = expr("doc_id <=> keep_id AND repeat = 1").alias("kept")
        return reliable_checkpoint(
            exploded.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")
        )


def drop_exact_duplicates(
    docs: DataFrame, sentences_per_chunk: int = 16, fingerprint: Fingerprint = xxhash64
) -> DataFrame:
    """Deduplicate `docs`, returning the rows that `find_exact_duplicates` marks as `kept`.

    Each group is reduced to its canonical row without being joined back to its members.
    """
    chunks = split_content_chunks(docs, sentences_per_chunk)
    with workspace(docs.sparkSession) as store:
        manifests = store(
            _build_chunk_manifests(_fingerprint_chunks(chunks, fingerprint, store))
        )
        canonical_docs = manifests.groupBy("recipe", "text_sha256").agg(
            F.max("doc_id").alias("doc_id")
        )
        return select_rows_by_key(
            docs,
            reliable_checkpoint(
                canonical_docs.select(row_key("text_sha256").alias("key"))
            ),
        )


def _fingerprint_chunks(
    chunks: DataFrame, fingerprint: Fingerprint, store: Store
) -> DataFrame:
    """Add `fingerprint` and `variant`, which numbers distinct chunks whose fingerprints collide."""
    join_keys = ["fingerprint", "chunk"]
    fingerprinted = chunks.withColumn("fingerprint", fingerprint(col("chunk")))
    chunk_contents = fingerprinted.select(*join_keys)
    collisions = store(
        chunk_contents.distinct().groupBy("fingerprint").count().filter("count > 1")
    )
    variant_number = row_number().over(
        Window.partitionBy("fingerprint").orderBy("chunk")
    )
    colliding_chunks = chunk_contents.join(
        collisions, "fingerprint", "left_semi"
    ).distinct()
    variants = store(colliding_chunks.withColumn("variant", variant_number))
    return fingerprinted.join(variants, join_keys, "left").fillna({"variant": 0})


def _build_chunk_manifests(fingerprinted_chunks: DataFrame) -> DataFrame:
    entries = sort_array(collect_set(struct("position", "fingerprint", "variant")))
    manifest = transform(entries, lambda entry: entry.dropFields("position"))
    return fingerprinted_chunks.groupBy("doc_id", "text_sha256").agg(
        *alias_columns(recipe=manifest, repeats=count_if(col("position") == 0))
    )
