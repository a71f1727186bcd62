"""Test the built-in checks and rule sets. All card numbers and tokens are synthetic."""

from decimal import Decimal

import pytest

from postloom.jobs import screening
from postloom.plans import field_rules
from postloom.quality import checks, flat_posts
from postloom.quality.rules import (
    Rule,
    RuleSet,
    filter_valid_items,
    rejected_rows,
    valid_rows,
)
from postloom.sources.inputs import read_table
from tests.compare import assert_same_rows, table_to_dicts
from tests.rows import (
    evaluate_expression,
    create_input_df,
    make_post,
    create_posts_df,
    parse_utc,
)

NOW = parse_utc("2026-07-04")
RANDOM_UUID = "123e4567-e89b-42d3-a456-426614174000"

# Each case is (check, valid values, invalid values).
CHECK_CASES = [
    (checks.greater_than(4), [5], [4]),
    (checks.at_least(4), [4], [3]),
    (checks.less_than(0.5), [0.4], [0.5]),
    (checks.at_most(4), [4], [5]),
    (checks.at_least(4) & checks.less_than(6), [4, 5], [3, 6]),
    (checks.less_than(4) | checks.at_least(6), [3, 6], [4, 5]),
    (checks.multiple_of(3), [0, -9], [4]),
    (checks.multiple_of(Decimal("0.1")), [Decimal("0.30")], [Decimal("0.35")]),
    (checks.finite(), [-1e308], [float("nan"), float("-inf")]),
    (checks.one_of("a", "b"), ["a"], ["A"]),
    (~checks.one_of(1), [2], [1]),
    (checks.decimal_text(), ["-1.50"], ["1.", "1e3"]),
    (checks.max_decimal_places(2), ["1.2500", "7"], ["1.001"]),
    (checks.max_whole_digits(2), ["-0099.123"], ["100"]),
    (checks.min_length(2), ["😀😀"], ["😀"]),
    (checks.max_length(1), ["😀", ""], ["ab"]),
    (checks.matches("a|b"), ["a"], ["ab", "a\n"]),
    (checks.contains("b"), ["abc"], ["aBc"]),
    (checks.starts_with("a"), ["ab"], ["ba"]),
    (checks.ends_with("a"), ["ba"], ["ab"]),
    (checks.min_items(1), [[1]], [[]]),
    (checks.max_items(1), [[1]], [[1, None]]),
    (checks.unique_items(), [[1, None, None]], [[1, 2, 1]]),
    (checks.each_item(checks.at_least(0)), [[], [0, 1]], [[1, -1], [None, -1]]),
    (checks.zoned_time(), ["2026-01-01T00:00:00+19:00"], ["2026-01-01T00:00:00"]),
    (checks.local_time(), ["2026-01-01T00:00:00"], ["2026-01-01T00:00:00Z"]),
    (checks.batch_time(), ["2026-6-9 1:2:3"], ["2026/06/19 21:02:51"]),
    (checks.before(NOW), [parse_utc("2026-07-03 23:59:59.999999")], [NOW]),
    (checks.after(NOW), [parse_utc("2026-07-04 00:00:00.000001")], [NOW]),
    (checks.email(), ["a@b.example"], ["a@b"]),
    (checks.ip_address(), ["::1", "192.0.2.1"], ["192.0.2"]),
    (checks.uuid(), [RANDOM_UUID], [RANDOM_UUID[1:]]),
    (checks.uuid_version(4), [RANDOM_UUID], ["0" * 32]),
    (checks.url(), ["ftp://a.example"], ["a.example"]),
    (checks.url_scheme("https"), ["HTTPS://a.example"], ["http://a.example"]),
    (checks.json_text(), ["null"], ["nul"]),
    (checks.only_keys("a", "b"), ['{"a": {"c": 1}}'], ['{"A": null}']),
    (checks.base64_text(), ["YQ=="], ["YQ="]),
    (checks.byte_size(), ["1 KiB"], ["1 block"]),
]


@pytest.mark.parametrize(
    ("check", "good", "bad"),
    CHECK_CASES,
    ids=[check.demand for check, *_ in CHECK_CASES],
)
def test_check_handles_valid_invalid_and_null_values(spark, check, good, bad):
    results = evaluate_expression(spark, check("value"), [*good, *bad, None])
    assert results == [True] * len(good) + [False] * len(bad) + [None]


def test_status_reports_first_failed_check(spark):
    status = checks.status(
        "value", checks.required(), checks.at_least(0), checks.multiple_of(2)
    )
    assert evaluate_expression(spark, status, [None, -1, 1, 2]) == [
        "missing",
        "greater_than_equal",
        "multiple_of",
        "ok",
    ]


def test_filter_valid_items_drops_invalid_elements(spark):
    valid_items = filter_valid_items("value", checks.at_least(0))
    assert evaluate_expression(spark, valid_items, [[1, -1, None], None]) == [
        [1, None],
        None,
    ]


RULES = RuleSet(
    Rule("reachable", "email", checks.required() | checks.required().on("website")),
    Rule("limit.min", "daily_limit", checks.greater_than(0)),
    Rule("limit.step", "daily_limit", checks.multiple_of(50)),
    Rule("token", "api_token", checks.max_length(3), secret=True),
)
ACCOUNTS = [
    {"record_id": 1, "website": "w"},
    {"record_id": 2, "daily_limit": -1, "api_token": "made-up"},
    {"record_id": 3, "email": "e", "daily_limit": 50},
]


def test_rule_set_splits_valid_and_rejected_rows(spark):
    validated_df = RULES.check(create_input_df(spark, "account_records", ACCOUNTS))
    assert_same_rows(
        valid_rows(validated_df),
        create_input_df(spark, "account_records", ACCOUNTS[::2]),
    )
    assert (
        rejected_rows(validated_df).first().failed_fields
        == "api_token,daily_limit,email"
    )


def test_apply_rules_writes_and_counts_all_violations(spark, tmp_path):
    accounts_df = create_input_df(spark, "account_records", ACCOUNTS)
    summary_df = screening.apply_rules(accounts_df, RULES, str(tmp_path), "record_id")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/violations").drop("error_message"),
        [
            (2, "reachable", "email", "value_error", None),
            (2, "limit.min", "daily_limit", "greater_than", "-1"),
            (2, "limit.step", "daily_limit", "multiple_of", "-1"),
            (2, "token", "api_token", "string_too_long", "*" * 10),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/rows/is_valid=true").count() == 2
    assert {
        row.rule: row.checked_rows
        for row in summary_df.filter("failed_rows = 1").collect()
    } == {
        "reachable": 3,
        "limit.min": 2,
        "limit.step": 2,
        "token": 1,
        "all": 3,
    }


def test_rule_set_rejects_duplicate_rule_names():
    with pytest.raises(ValueError, match="names of their own"):
        RULES + RULES


def test_storage_violations_include_rule_names(spark):
    rows = [
        make_post(tweet_id="sound", hashtags="a,b,c"),
        make_post(tweet_id="short", batch_id="a" * 31),
        make_post(tweet_id="not hex", batch_id="z" * 32),
        make_post(tweet_id="slashes", batch_datetime="2026/06/19 21:02:51"),
        make_post(tweet_id="two", like_count=-1, text=None),
    ]
    validated_df = flat_posts.check_rows(create_posts_df(spark, rows))
    assert_same_rows(
        flat_posts.STORAGE_RULES.violations(validated_df, "tweet_id").select(
            "tweet_id", "rule"
        ),
        [
            ("short", "batch_id_hex"),
            ("not hex", "batch_id_hex"),
            ("slashes", "batch_datetime_real"),
            ("two", "like_count_min"),
            ("two", "text_required"),
        ],
    )


def test_account_violations_include_card_errors_and_mask_secrets(spark, data_dir):
    violations = table_to_dicts(field_rules.account_violations(spark, data_dir))
    violation_keys = {
        (row["record_id"], row["field"], row["error_code"]) for row in violations
    }
    cards = table_to_dicts(field_rules.check_cards_and_mask(spark, data_dir))
    invalid_cards = [
        row for row in cards if row["card_status"] not in ("ok", "missing")
    ]
    assert invalid_cards
    assert all(
        (row["record_id"], "card_number", row["card_status"]) in violation_keys
        for row in invalid_cards
    )

    output_text = repr(violations) + repr(cards)
    for account in read_table(spark, data_dir, "account_records").collect():
        for secret in filter(None, (account.card_number, account.api_token)):
            assert secret.strip() not in output_text
