"""Validation rules for typed posts from the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, array_size, coalesce, col

from postloom.functions.columns import alias_columns
from postloom.quality import checks
from postloom.quality.raw_posts import MAX_COUNT
from postloom.quality.rules import Rule, RuleSet, filter_valid_items

LIKES = "public_metrics.like_count"
REPLIES = "public_metrics.reply_count"
QUOTES = "public_metrics.quote_count"

FEED_RULES = RuleSet(
    Rule("id_required", "id", checks.required()),
    Rule("id_digits", "id", checks.matches("[0-9]+", "hold only digits")),
    Rule("text_min", "text", checks.min_length(1)),
    Rule("text_max", "text", checks.max_length(500)),
    Rule("likes_min", LIKES, checks.at_least(0)),
    Rule("likes_max", LIKES, checks.at_most(MAX_COUNT)),
    Rule("lang_known", "lang", checks.one_of("en", "es", "fr")),
    Rule("not_repost", "text", ~checks.starts_with("RT @")),
    Rule("secure_links", "text", ~checks.contains("http://")),
    Rule("utc_time", "created_at", checks.ends_with("Z") | checks.ends_with("+00:00")),
    Rule(
        "quote_ratio",
        QUOTES,
        checks.satisfies(
            "not exceed the replies", lambda quotes: quotes <= col(REPLIES)
        ),
    ),
)

VALID_TAG = checks.required() & checks.min_length(1) & checks.max_length(50)
VALID_TAG_LIST = (
    checks.each_item(VALID_TAG) & checks.unique_items() & checks.max_items(10)
)


def check_tag_lists(feed_df: DataFrame) -> DataFrame:
    """Validate each feed record's hashtags and return the distinct valid ones in `clean_tags`."""
    tags_df = feed_df.withColumn("tags", coalesce("hashtags", array()))
    return tags_df.withColumn("good", filter_valid_items("tags", VALID_TAG)).select(
        "id",
        "received_at",
        *alias_columns(
            item_count=array_size("tags"),
            bad_items=array_size("tags") - array_size("good"),
            has_repeats=~checks.unique_items()("tags"),
            clean_tags=array_distinct("good"),
            is_valid=VALID_TAG_LIST("tags"),
        ),
    )
