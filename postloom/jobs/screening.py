"""Validate a table in a single pass and write its valid and invalid rows without running a load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postloom.quality import raw_posts, reports
from postloom.quality.rules import RuleSet
from postloom.sources.outputs import write_parquet, write_with_quarantine


def split_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Write the original records with their `failed_fields`, partitioned by validity."""
    validated = raw_posts.check_records(records)
    failed_fields = raw_posts.failed_fields().alias("failed_fields")
    return write_with_quarantine(
        validated.select(*records.columns, "is_valid", failed_fields), output_dir
    )


def validate_and_clean(
    records: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid records as typed posts, and a quality report for each batch.

    Both come from a single pass written to `output_dir`, where invalid records keep their payload.
    """
    validated = raw_posts.check_records(records)
    results = write_with_quarantine(
        validated.withColumn("payload", expr("IF(is_valid, NULL, payload)")), output_dir
    )
    return raw_posts.valid_posts(
        results, "record_id", "batch_id"
    ), reports.batch_reports(results)


def apply_rules(
    df: DataFrame, rules: RuleSet, output_dir: str, *id_cols: str
) -> DataFrame:
    """Write the validated rows and their violations, and return a summary per rule.

    Valid rows are in `<output_dir>/rows/is_valid=true`. `<output_dir>/violations` has one row per
    input row and failed rule, identified by the columns in `id_cols`.
    """
    validated = write_with_quarantine(rules.check(df), f"{output_dir}/rows")
    write_parquet(rules.violations(validated, *id_cols), f"{output_dir}/violations")
    return rules.summary(validated)
