"""Test raw post validation, rule by rule and against a pure Python reference implementation."""

import json
import random
import re
from datetime import datetime
from decimal import Decimal

import pytest

from postloom.jobs import screening
from postloom.quality import gate, raw_posts, reports
from postloom.schemas import COUNT_COLUMNS, NESTED_POST
from tests.compare import assert_same_rows, table_to_dicts
from tests.odd_tables import INVALID_PAYLOADS, TIMESTAMPS
from tests.rows import (
    ABSENT,
    batch_id,
    make_batches,
    create_input_df,
    metrics,
    payload,
    make_records,
)

LIKE_COUNT_PATH = "public_metrics.like_count"


def make_payload_with_likes(json_text: str) -> str:
    return payload(public_metrics=metrics(like_count="?")).replace('"?"', json_text)


CASES = {
    "sound": (payload(), []),
    "all counts zero": (payload(public_metrics=metrics(0, 0, 0, 0)), []),
    "negative count": (
        make_payload_with_likes("-1"),
        [(LIKE_COUNT_PATH, "greater_than_equal")],
    ),
    "huge count": (
        make_payload_with_likes("100000000"),
        [(LIKE_COUNT_PATH, "less_than_equal")],
    ),
    "count with exponent": (make_payload_with_likes("1e7"), []),
    "count of minus zero": (make_payload_with_likes("-0.0"), []),
    "tiny fraction": (
        make_payload_with_likes("1e-30"),
        [(LIKE_COUNT_PATH, "int_parsing")],
    ),
    "fraction in a string": (
        make_payload_with_likes('"5.0"'),
        [(LIKE_COUNT_PATH, "int_parsing")],
    ),
    "boolean in a string": (
        make_payload_with_likes('"true"'),
        [(LIKE_COUNT_PATH, "int_parsing")],
    ),
    "padded digits": (
        make_payload_with_likes('" 5"'),
        [(LIKE_COUNT_PATH, "int_parsing")],
    ),
    "many leading zeros": (make_payload_with_likes(f'"{"0" * 40}5"'), []),
    "absent count": (
        payload(public_metrics=metrics(like_count=ABSENT)),
        [(LIKE_COUNT_PATH, "missing")],
    ),
    "absent counts": (payload(public_metrics=ABSENT), [("public_metrics", "missing")]),
    "null counts": (payload(public_metrics=None), [("public_metrics", "dict_type")]),
    "short id": (payload(id="123"), [("id", "string_too_short")]),
    "id with letters": (
        payload(id="abc123def456"),
        [("id", "string_pattern_mismatch")],
    ),
    "id as a number": (payload(id=1234567890), [("id", "string_type")]),
    "empty text": (payload(text=""), [("text", "string_too_short")]),
    "time with a space": (
        payload(created_at="2026-06-19 21:02:51"),
        [("created_at", "datetime_parsing")],
    ),
    "language as a word": (
        payload(lang="english"),
        [("lang", "string_pattern_mismatch")],
    ),
    "null language": (payload(lang=None), [("lang", "string_type")]),
    "tags as one string": (payload(hashtags="a,b"), [("hashtags", "list_type")]),
    "empty tags": (payload(hashtags=["a", "", ""]), [("hashtags", "value_error")]),
    "tags of other types": (
        payload(hashtags=[None, "", 7]),
        [("hashtags.0", "string_type"), ("hashtags.2", "string_type")],
    ),
    "repeated key, last good": ('{"id": 1, ' + payload()[1:], []),
    "repeated key, last bad": (
        payload()[:-1] + ', "id": null}',
        [("id", "string_type")],
    ),
    "repeated nested key": (make_payload_with_likes('-1, "like_count": 1'), []),
    "unknown fields": (payload(items={"id": 1}, broken="x"), []),
    "outer white space": (f"\n {payload()}\t", []),
    "two objects": (f"{payload()},{payload()}", [("unknown", "dict_type")]),
    "single quotes": (payload().replace('"', "'"), [("unknown", "dict_type")]),
    "trailing comma": (payload()[:-1] + ",}", [("unknown", "dict_type")]),
    "not a number": (make_payload_with_likes("NaN"), [("unknown", "dict_type")]),
    "broken inside the counts": (
        make_payload_with_likes("1,,"),
        [("unknown", "dict_type")],
    ),
    "broken escape": (payload().replace("hello", r"\x"), [("unknown", "dict_type")]),
    "broken unknown field": (
        payload(x="?").replace('"?"', "[1 2]"),
        [("unknown", "dict_type")],
    ),
}


def validate_payloads(spark, *payloads_per_batch):
    return raw_posts.check_records(
        create_input_df(spark, "landing_records", make_records(*payloads_per_batch))
    )


@pytest.fixture(scope="module")
def outcomes(spark):
    return {
        row["payload"]: row
        for row in table_to_dicts(
            validate_payloads(spark, [text for text, _ in CASES.values()])
        )
    }


@pytest.mark.parametrize("case", CASES)
def test_rule_reports_expected_errors(outcomes, case):
    text, expected = CASES[case]
    assert [
        (error["path"], error["error_code"]) for error in outcomes[text]["faults"]
    ] == expected
    assert outcomes[text]["is_valid"] == (not expected)


def is_time(text: str) -> bool:
    pattern = r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:[0-5]\d)"
    try:
        return bool(
            re.fullmatch(pattern, text, re.ASCII) and datetime.fromisoformat(text)
        )
    except ValueError:
        return False


def is_valid_count(value) -> bool:
    if isinstance(value, str) and value.isascii() and value.isdigit():
        value = int(value)
    return (
        isinstance(value, int | Decimal)
        and 0 <= value <= 10_000_000
        and value == int(value)
    )


STRING_RULES = {
    "id": lambda text: text.isdecimal() and len(text) >= 10,
    "text": lambda text: 1 <= len(text) <= 500,
    "created_at": is_time,
    "author_id": lambda text: True,
    "username": lambda text: 1 <= len(text) <= 50,
    "lang": lambda text: text.isalpha() and 2 <= len(text) <= 5,
}


def parse_payload(text: str | None) -> dict | None:
    try:
        value = json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return None
    return {"lang": "en", "hashtags": []} | value if isinstance(value, dict) else None


def get_invalid_field_paths(text: str | None) -> list[str]:
    if (post := parse_payload(text)) is None:
        return ["unknown"]
    paths = [
        name
        for name, is_valid in STRING_RULES.items()
        if not (isinstance(post.get(name), str) and is_valid(post[name]))
    ]
    if isinstance(counts := post.get("public_metrics"), dict):
        paths += [
            f"public_metrics.{name}"
            for name in COUNT_COLUMNS
            if not is_valid_count(counts.get(name))
        ]
    else:
        paths.append("public_metrics")
    if not isinstance(tags := post["hashtags"], list):
        return [*paths, "hashtags"]
    non_string_tag_paths = [
        f"hashtags.{index}"
        for index, tag in enumerate(tags)
        if not isinstance(tag, str)
    ]
    return paths + (non_string_tag_paths or ["hashtags"] * ("" in tags))


def make_fuzzed_payloads(count: int) -> list[str]:
    """Generate payloads with edge-case field values or a single inserted or replaced character."""
    rng = random.Random(1)
    edge_values = [
        ABSENT,
        None,
        True,
        0,
        -1,
        2.5,
        7.0,
        "",
        "7",
        "ß",
        "1" * 10,
        [],
        [""],
        [1],
        {},
        *TIMESTAMPS,
    ]
    payloads = []
    for _ in range(count):
        counts = metrics(**{rng.choice(COUNT_COLUMNS): rng.choice(edge_values)})
        overrides = {
            rng.choice(NESTED_POST.names): rng.choice(edge_values) for _ in range(2)
        }
        payloads.append(payload(**{"public_metrics": counts} | overrides))
        valid_payload = payload(extra=[{"k": "v"}, 1.5])
        index = rng.randrange(len(valid_payload))
        payloads.append(
            valid_payload[:index]
            + rng.choice('"\\,:[]{}0e-. \n')
            + valid_payload[index + rng.randrange(2) :]
        )
    return payloads


def test_validation_errors_match_python_reference(spark):
    for row in table_to_dicts(
        validate_payloads(spark, make_fuzzed_payloads(2000), INVALID_PAYLOADS)
    ):
        assert [error["path"] for error in row["faults"]] == get_invalid_field_paths(
            row["payload"]
        ), row


def test_duplicates_of_hot_id_are_ranked_across_blocks(spark):
    record_ids = [n * 7919 for n in range(-50, 250)]
    rows = [
        {"record_id": n, "batch_id": "b", "payload": payload()}
        for n in reversed(record_ids)
    ]
    duplicates_df = reports.find_duplicate_posts(
        raw_posts.check_records(create_input_df(spark, "landing_records", rows))
    )
    expected = [
        (n, "b", "1000000001", rank, record_ids[0])
        for rank, n in enumerate(record_ids, start=1)
    ]
    assert_same_rows(duplicates_df, expected[1:])


def test_validate_and_clean_keeps_duplicates_and_reports_each_batch(spark, tmp_path):
    unique_payloads = [payload(id=str(10**10 + n), lang="EN") for n in range(1000)]
    valid_payload = payload()
    invalid_payload = payload(id="x")
    landing_records = make_records(
        unique_payloads,
        [valid_payload] * 5,
        [valid_payload, invalid_payload],
        [invalid_payload] * 5,
    )
    posts_df, report_df = screening.validate_and_clean(
        create_input_df(spark, "landing_records", landing_records),
        str(tmp_path / "checked"),
    )
    assert posts_df.groupBy("lang").count().collect() == [("en", 1006)]
    assert_same_rows(
        report_df.select(
            "batch_id", "valid_tweets", "invalid_tweets", "duplicate_count", "passed"
        ),
        [
            (batch_id(1), 1000, 0, 0, True),
            (batch_id(2), 5, 0, 4, False),
            (batch_id(3), 1, 1, 0, False),
            (batch_id(4), 0, 5, 0, False),
        ],
    )


def test_split_records_preserves_valid_and_invalid_payloads(spark, tmp_path):
    landing_df = create_input_df(
        spark, "landing_records", make_records([payload(), "{"])
    )
    screening.split_records(landing_df, str(tmp_path / "split"))
    for partition_value, text in (("true", payload()), ("false", "{")):
        assert (
            spark.read.parquet(f"{tmp_path}/split/is_valid={partition_value}")
            .first()
            .payload
            == text
        )


@pytest.mark.parametrize(
    ("minimum", "passed"), [(0, True), (0.28, True), (0.281, False)]
)
def test_quality_gate_threshold_comparison_is_exact(spark, minimum, passed):
    # 25 * 0.28 is more than 7 in floating point.
    validated_df = validate_payloads(spark, [payload()] * 7 + [None] * 18)
    batches_df = create_input_df(
        spark, "landing_batches", make_batches("2026-07-04", "2026-07-05")
    )
    assert_same_rows(
        gate.evaluate_batches(validated_df, batches_df, minimum),
        [(batch_id(1), 25, 7, 0.28, passed), (batch_id(2), 0, 0, 0.0, False)],
    )


def test_quality_gate_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="from 0 to 1"):
        gate.passes_gate(80)
