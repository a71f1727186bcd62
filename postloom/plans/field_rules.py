"""Declarative validation of the live feed and author account data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postloom.jobs import screening
from postloom.operators import authors
from postloom.plans import AS_OF
from postloom.quality import accounts, feed, rules
from postloom.sources.files import output_folder
from postloom.sources.inputs import read_posts, read_table


def apply_rule_set(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the feed's valid rows and violations, and count checked and failed rows per rule."""
    feed_posts = read_table(spark, data_dir, "feed_posts")
    output_dir = output_folder(spark, output)
    return screening.apply_rules(
        feed_posts, feed.FEED_RULES, output_dir, "id", "received_at"
    )


def check_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid and duplicate items in the feed's hashtag lists, with the cleaned lists."""
    return feed.check_tag_lists(read_table(spark, data_dir, "feed_posts"))


def check_known_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors of stored posts with no matching account record."""
    post_authors = authors.author_activity(read_posts(spark, data_dir))
    return rules.unknown_values(
        post_authors, _read_accounts(spark, data_dir), "user_id"
    )


def account_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all account rule violations without exposing card numbers or tokens."""
    return accounts.violations(_read_accounts(spark, data_dir))


def check_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each account has the required fields for its type."""
    return accounts.check_by_type(_read_accounts(spark, data_dir))


def check_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bounds, multiples, finiteness, precision and scale of numeric account fields."""
    return accounts.check_numbers(_read_accounts(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each display name, derive three case variants and validate its length."""
    return accounts.normalise_names(_read_accounts(spark, data_dir))


def check_times(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Convert account timestamps to UTC and report zone awareness, past or future, and unit."""
    return accounts.check_times(_read_accounts(spark, data_dir), now)


def check_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each URL is well formed and allowed, and extract its scheme, host and port."""
    return accounts.check_websites(_read_accounts(spark, data_dir))


def check_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's email address, IP address and device UUID, where well formed."""
    return accounts.check_identifiers(_read_accounts(spark, data_dir))


def check_encoded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and decode string-encoded account fields: JSON, base64 and byte sizes."""
    return accounts.check_encoded_values(_read_accounts(spark, data_dir))


def check_cards_and_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate payment card numbers, and mask card numbers and tokens in the output."""
    return accounts.check_cards(_read_accounts(spark, data_dir))


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_records")
