"""Validation of author account data. Each check returns one row per record without a shuffle."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lower,
    unix_millis,
    upper,
    when,
)

from postloom.functions import formats, text, times
from postloom.functions.columns import alias_columns
from postloom.functions.json_values import is_json
from postloom.quality import checks
from postloom.quality.checks import STATUS_OK, status
from postloom.quality.rules import Rule, RuleSet

NOT_NULL = checks.required()
SECRET_FIELDS = ("card_number", "api_token")

REQUIRED_BY_TYPE = {
    "person": ("display_name", "email"),
    "business": ("email", "website", "card_number"),
    "bot": ("api_token", "daily_limit"),
}
NOT_EMPTY = (
    NOT_NULL & checks.satisfies("not be empty", lambda v: v.cast("string") != "")
).coded(NOT_NULL.code)
TYPE_RULES = RuleSet.selected_by(
    "account_type",
    {
        account_type: [
            Rule(field, field, NOT_EMPTY, field in SECRET_FIELDS) for field in fields
        ]
        for account_type, fields in REQUIRED_BY_TYPE.items()
    },
)

LIMIT_CHECKS = (checks.greater_than(0), checks.at_most(2400), checks.multiple_of(50))
SCORE_CHECKS = (checks.finite(), checks.at_least(0), checks.less_than(1))
BUDGET_CHECKS = (
    checks.decimal_text(),
    checks.max_decimal_places(2),
    checks.max_whole_digits(6),
)
NAME_CHECKS = (checks.min_length(1), checks.max_length(50))

DEFAULT_PORTS = {"http": 80, "https": 443}
WEBSITE_CHECKS = (
    checks.max_length(2083).coded("url_too_long"),
    checks.url(),
    checks.url_scheme(*DEFAULT_PORTS),
)

# Constraints on each field when present. Display names and card numbers are trimmed first.
FORMAT_CHECKS = {
    "account_type": (NOT_NULL, checks.one_of(*REQUIRED_BY_TYPE)),
    "display_name": NAME_CHECKS,
    "email": (checks.email(),),
    "website": WEBSITE_CHECKS,
    "last_ip": (checks.ip_address(),),
    "device_id": (checks.uuid(),),
    "signed_up": (
        (checks.zoned_time() | checks.local_time()).coded("datetime_parsing"),
    ),
    "daily_limit": LIMIT_CHECKS,
    "spam_score": SCORE_CHECKS,
    "ad_budget": BUDGET_CHECKS,
    "card_number": checks.card_number(),
    "upload_quota": (checks.byte_size(),),
    "avatar": (checks.base64_text(),),
    "settings": (checks.json_text(),),
}
ACCOUNT_RULES = TYPE_RULES + RuleSet(
    *(
        Rule(f"{field}_{check.code}", field, check, field in SECRET_FIELDS)
        for field, field_checks in FORMAT_CHECKS.items()
        for check in field_checks
    )
)


def violations(accounts_df: DataFrame) -> DataFrame:
    """Return one row per `ACCOUNT_RULES` violation, with card numbers and tokens masked."""
    trimmed_columns = {
        name: text.strip(name) for name in ("display_name", "card_number")
    }
    checked_df = ACCOUNT_RULES.check(accounts_df.withColumns(trimmed_columns))
    return ACCOUNT_RULES.violations(checked_df, "record_id")


def check_by_type(accounts_df: DataFrame) -> DataFrame:
    """Check that each account has the fields required by its type and list any missing ones."""
    account_type = col("account_type")
    type_status = (
        when(isnull(account_type), "union_tag_not_found")
        .when(~account_type.isin(*REQUIRED_BY_TYPE), "union_tag_invalid")
        .when(col("is_valid"), STATUS_OK)
        .otherwise(NOT_EMPTY.code)
    )
    checked_df = TYPE_RULES.check(accounts_df)
    return checked_df.select(
        "record_id", *alias_columns(status=type_status, missing_fields="failed_fields")
    )


def check_numbers(accounts_df: DataFrame) -> DataFrame:
    """Validate the daily limit, spam score and ad budget, and cast valid budgets to decimal."""
    statuses = {
        "limit_status": status("daily_limit", NOT_NULL, *LIMIT_CHECKS),
        "score_status": status("spam_score", NOT_NULL, *SCORE_CHECKS),
        "budget_status": status("ad_budget", NOT_NULL, *BUDGET_CHECKS),
    }
    budget = when(
        col("budget_status") == STATUS_OK, col("ad_budget").try_cast("decimal(8,2)")
    )
    return accounts_df.withColumns(statuses).select(
        "record_id", *statuses, budget.alias("budget")
    )


def normalise_names(accounts_df: DataFrame) -> DataFrame:
    """Trim the display name, validate its length and add lower, upper and title case forms."""
    names_df = accounts_df.select(
        "record_id", text.strip("display_name").alias("stripped")
    )
    return names_df.withColumns(
        {
            "lower_name": lower("stripped"),
            "upper_name": upper("stripped"),
            "title_name": text.title_case("stripped"),
            "status": status("stripped", NOT_NULL, *NAME_CHECKS),
        }
    )


def check_times(accounts_df: DataFrame, now: datetime) -> DataFrame:
    """Convert the sign-up and last-seen timestamps to UTC.

    Also report whether `signed_up` is timezone-aware, how it compares with `now`, and the epoch
    unit of `last_seen`.
    """
    parsed_df = accounts_df.withColumns(
        {"zoned": times.instant("signed_up"), "local": times.local_instant("signed_up")}
    )
    signed_up = coalesce("zoned", "local")
    zone_status = (
        when(isnull("signed_up"), NOT_NULL.code)
        .when(isnotnull("zoned"), "aware")
        .when(isnotnull("local"), "naive")
        .otherwise("invalid")
    )
    relative_to_now = (
        when(checks.before(now)(signed_up), "past")
        .when(checks.after(now)(signed_up), "future")
        .when(isnotnull(signed_up), "now")
    )
    is_epoch_seconds = times.is_unix_seconds("last_seen")
    return parsed_df.select(
        "record_id",
        *alias_columns(
            zone_status=zone_status,
            signed_up_utc=times.format_utc_millis(unix_millis(signed_up)),
            tense=relative_to_now,
            last_seen_unit=when(is_epoch_seconds, "seconds").when(
                ~is_epoch_seconds, "milliseconds"
            ),
            last_seen_utc=times.format_utc_millis(times.to_epoch_millis("last_seen")),
        ),
    )


def check_websites(accounts_df: DataFrame) -> DataFrame:
    """Validate website URLs and extract the scheme, host and port from the valid ones."""
    checked_df = accounts_df.withColumn(
        "status", status("website", NOT_NULL, *WEBSITE_CHECKS)
    )
    parsed_df = checked_df.withColumn(
        "url", when(col("status") == STATUS_OK, formats.url_parts("website"))
    )
    default_ports = [
        when(col("url.scheme") == scheme, port)
        for scheme, port in DEFAULT_PORTS.items()
    ]
    port = coalesce("url.port", *default_ports).alias("port")
    return parsed_df.select("record_id", "status", "url.scheme", "url.host", port)


def check_identifiers(accounts_df: DataFrame) -> DataFrame:
    """Return the normalized email address, IP version and device UUID, each null if malformed."""
    identifiers_df = accounts_df.select(
        "record_id",
        *alias_columns(
            email_address=formats.email_address("email"),
            ip_version=formats.ip_version("last_ip"),
            uuid=formats.normalize_uuid("device_id"),
        ),
    )
    return identifiers_df.withColumn("uuid_version", formats.uuid_version("uuid"))


def check_encoded_values(accounts_df: DataFrame) -> DataFrame:
    """Check that `settings` is valid JSON and compute the avatar and quota sizes in bytes."""
    return accounts_df.select(
        "record_id",
        *alias_columns(
            settings_is_json=is_json("settings"),
            avatar_bytes=formats.base64_length("avatar"),
            quota_bytes=formats.byte_size("upload_quota"),
        ),
    )


def check_cards(accounts_df: DataFrame) -> DataFrame:
    """Validate the payment card, detect its brand, and mask the card number and API token."""
    cards_df = accounts_df.withColumn("card", text.strip("card_number"))
    checked_df = cards_df.withColumn(
        "card_status", status("card", NOT_NULL, *checks.card_number())
    )
    is_valid = col("card_status") == STATUS_OK
    return checked_df.select(
        "record_id",
        "card_status",
        *alias_columns(
            brand=when(is_valid, formats.card_brand("card")),
            masked_card=when(is_valid, formats.mask_card_number("card")),
            masked_token=formats.mask_secret("api_token"),
        ),
    )
