"""Second stage of the two-stage load: flatten raw posts, revalidate them and write Parquet.

Many raw files are combined into a few large Parquet files. A batch can span several JSON array
files, so their rows record the source `raw_key`, which makes reprocessing a file idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    forall,
    isnotnull,
    lit,
    to_json,
    when,
)

from postloom.functions.columns import alias_columns
from postloom.functions.engagement import total
from postloom.functions.times import batch_partition_columns, date_partition_columns
from postloom.jobs import audit, ownership, raw_zone
from postloom.jobs.admission import CLEAN_FAILED, SUCCESS
from postloom.jobs.running import alongside
from postloom.operators.documents import DOCUMENT, RECORD, explode_arrays
from postloom.operators.reshape import STORED_COLUMN_NAMES, to_stored_rows
from postloom.quality import checks
from postloom.quality.flat_posts import DEFAULTS, STORAGE_RULES
from postloom.quality.raw_posts import typed_fields
from postloom.quality.rules import OUTCOMES, Rule, RuleSet, rejected_rows, valid_rows
from postloom.schemas import (
    BATCH_LOCATION_COLUMNS,
    DATE_PARTITION_COLUMNS,
    NESTED_POST,
    TEXT,
)
from postloom.session import cached, reliable_checkpoint
from postloom.sources.bucket import Bucket

UNREADABLE = "unreadable"
ALREADY_STORED = "already_stored"

# At this stage a null means the source value had the wrong type, so defaults are not applied.
RAW_ROW_RULES = STORAGE_RULES + RuleSet(
    *(Rule(f"{name}_required", name, checks.required()) for name in DEFAULTS)
)


def process_files(files: DataFrame, bucket: Bucket) -> DataFrame:
    """Process files whose `body` is a JSON array of posts and return a report per `raw_key`.

    Each file needs a `batch_id` and `batch_datetime`. Invalid elements are rejected individually.
    """
    dated_files = files.withColumns(batch_partition_columns())
    elements = explode_arrays(dated_files, "body", NESTED_POST.names).select(
        "*", *typed_fields(None)
    )
    joined_tags = when(forall("hashtags", isnotnull), array_join("hashtags", ","))
    rows = elements.withColumnsRenamed(
        STORED_COLUMN_NAMES | {"is_array": "readable"}
    ).withColumns({"hashtags": joined_tags, "is_element": isnotnull("element_index")})
    rejected_json = when(~col("is_valid"), to_json(DOCUMENT))
    validation_results = RAW_ROW_RULES.check(rows).withColumn("element", rejected_json)

    def quarantine_rejected() -> None:
        quarantine = bucket.rejected_rows(raw_key=TEXT, element=TEXT)
        rejected = rejected_rows(validated).filter("is_element")
        quarantine.append_once(
            rejected, dated_files.select("raw_key", *DATE_PARTITION_COLUMNS)
        )

    def log_warnings() -> None:
        audit.log_engagement_warnings(validated, dated_files, bucket)

    with cached(validation_results.drop(OUTCOMES, DOCUMENT, RECORD)) as validated:
        owned_by_others = ownership.get_batches_owned_by_others(
            bucket, ownership.RAW_FILES
        )
        # Claim first to materialize the cache, or concurrent steps would reparse the same files.
        claimed_rows = ownership.claim_batches(
            valid_rows(validated), bucket, ownership.RAW_FILES
        )
        sources = dated_files.filter("year <> ''").select(
            "raw_key", *DATE_PARTITION_COLUMNS
        )
        with alongside(bucket.spark, quarantine_rejected, log_warnings):
            bucket.processed(raw_key=TEXT).append_once(claimed_rows, sources)
            return bucket.log(
                "processed_files", _build_file_report(validated, owned_by_others)
            )


def process_batches(
    manifest: DataFrame, source: Bucket, bucket: Bucket, audited: bool = False
) -> DataFrame:
    """Process the batches that the first stage wrote to `source` and return a report per batch."""
    raw_key = concat("raw_folder", lit("/batch_id="), "batch_id").alias("raw_key")
    ingested = manifest.filter(col("status") == SUCCESS)
    batches = ingested.select("batch_id", "batch_datetime", raw_key).withColumns(
        date_partition_columns()
    )
    locations = batches.select(*BATCH_LOCATION_COLUMNS)
    rows = to_stored_rows(
        source.raw().rows_from(locations).join(batches, list(BATCH_LOCATION_COLUMNS))
    )
    flagged = rows.withColumns(dict.fromkeys(("is_element", "readable"), lit(True)))
    log_audit = audit.log_flat_stage if audited else audit.log_engagement_warnings

    def quarantine_rejected() -> None:
        bucket.rejected_rows().append_once(rejected_rows(validated), locations)

    with cached(RAW_ROW_RULES.check(flagged).drop(OUTCOMES)) as validated:
        owned_by_others = ownership.get_batches_owned_by_others(
            bucket, ownership.LANDING
        )
        # Claim first to materialize the cache, or concurrent steps would reparse the same files.
        claimed_rows = ownership.claim_batches(
            valid_rows(validated), bucket, ownership.LANDING
        )
        with alongside(
            bucket.spark,
            quarantine_rejected,
            lambda: log_audit(validated, locations, bucket),
        ):
            bucket.processed().append_once(claimed_rows, locations)
            return bucket.log(
                "processed_files", _build_file_report(validated, owned_by_others)
            )


def process_pending(bucket: Bucket, since: str = "") -> DataFrame:
    """Process raw zone batches that are not yet loaded and report on every ingested batch.

    Only batches at or after `since` are considered. Files missing from the ingestion manifest, or
    whose batch no longer matches its post count, are skipped and logged to `unusable_raw_files`.
    """
    ingestions = raw_zone.get_latest_ingestions(bucket).filter(
        col("batch_datetime") >= since
    )
    manifest = reliable_checkpoint(ingestions.withColumns(date_partition_columns()))
    locations = manifest.select(*BATCH_LOCATION_COLUMNS)

    def read_stored_totals() -> DataFrame:
        aggregations = alias_columns(
            stored_rows=count("*"), stored_likes=total("like_count")
        )
        return (
            bucket.processed()
            .rows_from(locations)
            .groupBy("batch_id")
            .agg(*aggregations)
        )

    raw_counts = (
        bucket.raw()
        .rows_from(locations)
        .groupBy("batch_id")
        .agg(count("id").alias("raw_rows"))
    )
    is_loaded = (col("origin") != ownership.LANDING) | expr(
        "stored_rows >= tweets_count"
    )
    skip_reason = when(is_loaded, ALREADY_STORED).when(
        expr("raw_rows <> tweets_count"), UNREADABLE
    )
    enriched = manifest
    for batch_metadata in (
        raw_counts,
        read_stored_totals(),
        ownership.get_batch_origins(bucket),
    ):
        enriched = enriched.join(batch_metadata, "batch_id", "left")
    batches = reliable_checkpoint(enriched.fillna(0).withColumn("earlier", skip_reason))
    process_batches(batches.filter("earlier IS NULL"), bucket, bucket)

    complete_batches = batches.filter("raw_rows = tweets_count")
    files = (
        bucket.raw().files().filter(concat_ws("-", *DATE_PARTITION_COLUMNS) >= since)
    )
    bucket.log(
        "unusable_raw_files",
        files.join(complete_batches, list(BATCH_LOCATION_COLUMNS), "left_anti"),
    )
    outcome = when(col("stored_rows") > 0, SUCCESS).otherwise(CLEAN_FAILED)
    report = batches.select("batch_id", "earlier", "raw_rows").join(
        read_stored_totals(), "batch_id", "left"
    )
    status = coalesce("earlier", outcome).alias("status")
    return report.fillna(0).select("batch_id", status, *report.columns[2:])


def _build_file_report(validated: DataFrame, owned_by_others: DataFrame) -> DataFrame:
    """Return each file's outcome, marking batches in `owned_by_others` as already stored."""
    status = (
        when(~bool_and("readable"), UNREADABLE)
        .when(bool_or("is_valid"), SUCCESS)
        .otherwise(CLEAN_FAILED)
    )
    file_stats = validated.groupBy("raw_key", "batch_id").agg(
        *alias_columns(
            status=status,
            stored_rows=count_if("is_valid"),
            rejected_rows=count_if(expr("is_element AND NOT is_valid")),
        )
    )
    skipped = owned_by_others.withColumn("skipped", lit(ALREADY_STORED))
    skip_overrides = {
        "status": coalesce("skipped", "status"),
        "stored_rows": expr("IF(skipped IS NULL, stored_rows, 0)"),
    }
    return (
        file_stats.join(skipped, "batch_id", "left")
        .withColumns(skip_overrides)
        .select(*file_stats.columns)
    )
