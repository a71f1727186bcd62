"""Mix sources to target weights using full epochs plus a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis (2006). Each document gets an exponentially distributed
key divided by its quality weight, and each source's documents are selected in key order until its
budget is reached. This reduces to one cutoff key per source, so no text is ever sorted.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    nanvl,
    octet_length,
    regexp_replace,
    row_number,
    shiftrightunsigned,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from postloom.functions.columns import alias_columns
from postloom.llm.corpus import text_or_empty
from postloom.llm.workspace import workspace
from postloom.session import get_shuffle_partitions
from postloom.sources.outputs import materialise_to_scratch

# Words are delimited by spaces and these other ASCII whitespace characters.
CONTROL_WHITESPACE = r"[\x09-\x0D]"

# Runs of the ASCII digits and symbols that are rare in prose.
NOT_PROSE = r"[!#-&*+/-9<->@\[-`{-~]+"

LOWEST_QUALITY, HIGHEST_QUALITY = 1e-9, 1e9


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name. Unlisted sources get a weight of 0."""
    cases = (when(col("source").eqNullSafe(name), weights[name]) for name in weights)
    return coalesce(*cases, lit(0.0))


def round_robin_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit(list(weights))[position % len(weights)]


def prose_quality() -> Column:
    """Return a quality weight from 0 to 1: lexical diversity times the fraction of prose bytes."""
    text, words = text_or_empty(), _words_column()
    diversity = try_divide(log1p(F.size(array_distinct(words))), log1p(F.size(words)))
    prose_bytes = octet_length(regexp_replace(text, NOT_PROSE, ""))
    return diversity * try_divide(prose_bytes, octet_length(text))


def compute_mix_allocation(docs: DataFrame, weight: Column, **options) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies` for each row.

    Sizes are in words, and `taken` is `size` times `copies`. See `mix_sources` for the options.
    """
    return _with_copies(docs, weight, **options).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "row.source",
        "copies",
    )


def mix_sources(docs: DataFrame, weight: Column, **options) -> DataFrame:
    """Resample `docs` to the target source weights, repeating or dropping rows as needed.

    A total of `budget` times the corpus word count is allocated by `weight`, an expression over
    `source`. Each source is capped at `max_epochs` times its size, and the excess is redistributed
    by weight. `quality` is a document's sampling weight in the final partial epoch, and `seed`
    makes the sample reproducible.

    Documents are never split, so a source misses its target by at most half a document. A null
    source is treated as a separate source. Documents without words are never selected, and those
    with null, NaN or non-positive quality are sampled last. Rows with the same id and text are
    sampled together, as if they were one long document.
    """
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return _with_copies(docs, weight, **options).select("row", repeats).select("row.*")


def source_targets(
    sizes: DataFrame, weight: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target` word count to a DataFrame of `source` and `source_size`.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. Each position in
    that order gives a lower bound on the words per unit of weight, and the largest bound is the
    exact value. The unpartitioned windows process only one row per source.
    """
    cap = col("source_size") * float(max_epochs)
    all_rows = Window.partitionBy()
    by_cap_ratio = Window.orderBy(try_divide(cap, "weight").asc_nulls_last(), "source")
    preceding = by_cap_ratio.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = F.sum("source_size").over(all_rows) * budget - zeroifnull(
        F.sum(cap).over(preceding)
    )
    remaining_weight = F.sum("weight").over(all_rows) - zeroifnull(
        F.sum("weight").over(preceding)
    )
    uncapped_target = zeroifnull(F.max("level").over(all_rows)) * col("weight")
    return (
        sizes.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "level",
            when(col("weight") > 0, try_divide(remaining_words, remaining_weight)),
        )
        .select(*sizes.columns, least(cap, uncapped_target).alias("target"))
    )


def _with_copies(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    key = _sampling_key(prose_quality() if quality is None else quality, seed)
    # Struct equality is null-safe for fields, so joins on `group` keep the null source.
    size = F.size(_words_column()).cast("long")
    group = struct("source")
    keyed_docs = docs.select(
        *alias_columns(row=struct("*"), group=group, size=size, key=key)
    )
    quotas = _compute_quotas(keyed_docs.drop("row"), weight, budget, max_epochs)
    is_sampled = expr("coalesce(key < cutoff OR key = cutoff AND takes_cutoff, false)")
    copies = when(col("size") > 0, col("epochs") + is_sampled.cast("long")).otherwise(0)
    return keyed_docs.join(quotas, "group").withColumn("copies", copies)


def _compute_quotas(
    keyed_docs: DataFrame, weight: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's number of full `epochs` and the `cutoff` key for its partial epoch.

    Sizes are prefix-summed at two levels: across narrow key ranges, then within the range where the
    budget runs out. Regardless of the weights, a range holds about a quarter of one task's data.
    """
    spark = keyed_docs.sparkSession
    range_columns = ["group", "range"]
    with workspace(spark) as store:
        keys = store(
            keyed_docs.withColumn(
                "range", floor(log2("key") * get_shuffle_partitions(spark))
            )
        )
        range_sizes = store(
            keys.groupBy(*range_columns).agg(F.sum("size").alias("size"))
        )
        source_sizes = range_sizes.groupBy("group", "group.source").agg(
            F.sum("size").alias("source_size")
        )
        targets = store(
            source_targets(source_sizes, weight, budget, max_epochs)
            .withColumn(
                "epochs", zeroifnull(floor(try_divide("target", "source_size")))
            )
            .withColumn("wanted", expr("target - epochs * source_size"))
        )
        candidate_ranges = range_sizes.join(targets.select("group", "wanted"), "group")
        cutoff_ranges = store(
            _find_cutoff(candidate_ranges, "range").select(*range_columns, "wanted")
        )
        grouped_keys = keys.join(cutoff_ranges, range_columns).groupBy(
            "group", "key", "wanted"
        )
        cutoff_keys = _find_cutoff(grouped_keys.agg(F.sum("size").alias("size")), "key")
        cutoffs = cutoff_keys.selectExpr(
            "group", "key AS cutoff", "2 * wanted >= size takes_cutoff"
        )
        return materialise_to_scratch(
            targets.join(cutoffs, "group", "left").hint("rebalance")
        )


def _find_cutoff(sizes: DataFrame, order_column: str) -> DataFrame:
    """Return each source's row where the prefix sum reaches `wanted`, with the amount still needed."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("group").orderBy(order_column)
    ) - col("size")
    remaining = sizes.withColumn("wanted", col("wanted") - preceding_size)
    return remaining.filter("0 < wanted AND wanted <= size")


def _sampling_key(quality: Column, seed: int) -> Column:
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    non_nan_quality = nanvl(quality.cast("double"), lit(0.0))
    weight = least(greatest(non_nan_quality, lit(LOWEST_QUALITY)), lit(HIGHEST_QUALITY))
    return -log((hash_bits + 0.5) / 2**52) / weight


def _words_column() -> Column:
    # Splitting on a single fixed character is much cheaper than matching each word with a regex.
    return array_remove(
        split(regexp_replace(text_or_empty(), CONTROL_WHITESPACE, " "), " "), ""
    )
