"""Property-based tests of text, time and format expressions against Python's standard library."""

import base64
import ipaddress
import json
import re
import uuid
from datetime import datetime
from fractions import Fraction

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import unix_micros

from postloom.functions import formats, text, times
from postloom.functions.json_values import is_json
from postloom.plans import field_rules
from postloom.sources.inputs import read_table
from tests.compare import assert_same_rows
from tests.rows import evaluate_expression

# Exclude the four separators that Python strips but Unicode doesn't classify as whitespace.
WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c < " "
)

batch_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def text_batch_strategy(*fragments: str, most: int = 8):
    """Return a strategy for batches of strings, each made of up to `most` fragments."""
    string_strategy = st.lists(st.sampled_from(fragments), max_size=most).map("".join)
    return st.lists(string_strategy, min_size=150, max_size=150)


def parse_or_none(parse, value):
    try:
        return None if value is None else parse(value)
    except (ValueError, KeyError, TypeError):
        return None


def ip_version(value):
    return parse_or_none(lambda address: ipaddress.ip_address(address).version, value)


def normalize_uuid(value):
    parsed = parse_or_none(uuid.UUID, value)
    return (
        str(parsed) if parsed and value.lower() in (parsed.hex, str(parsed)) else None
    )


def email_address(value):
    if value is None or len(value) > 2048:
        return None
    address = value.strip(" ")
    if address.endswith(">") and address.count("<") == 1 and address.count(">") == 1:
        address = address[address.index("<") + 1 : -1]
    local, _, domain = address.partition("@")
    labels = domain.split(".")
    is_valid = all(
        re.fullmatch(r"[\w%+-]+", part, re.ASCII) for part in local.split(".")
    ) and all(
        re.fullmatch("[A-Za-z0-9-]+", label) and label == label.strip("-")
        for label in labels
    )
    return f"{local}@{domain.lower()}" if is_valid and len(labels) > 1 else None


def holds_json(value):
    parsed = parse_or_none(
        lambda s: [json.loads(s, parse_constant={}.__getitem__)], value
    )
    return None if value is None else parsed is not None


def base64_length(value):
    if (
        value is None
        or len(value) % 4
        or not re.fullmatch("[A-Za-z0-9+/]*={0,2}", value)
    ):
        return None
    return len(base64.b64decode(value))


def byte_size(value):
    pattern = r" *(\d*\.?\d+) *(?:(b|bit)?|([kmgtpe])(?:(i?)(b|bit))?) *"
    match = value is not None and re.fullmatch(pattern, value.lower(), re.ASCII)
    if not match:
        return None
    number, bare_unit, prefix, binary_marker, unit = match.groups()
    factor = (1024 if binary_marker else 1000) ** (" kmgtpe".index(prefix or " "))
    size = int(Fraction(number) * factor / (8 if "bit" in (bare_unit, unit) else 1))
    return size if size < 2**63 else None


def assert_matches_reference(spark, expression, reference_func, values):
    actual = dict(zip(values, evaluate_expression(spark, expression, values)))
    assert actual == {value: reference_func(value) for value in values}


@batch_settings
@given(
    text_batch_strategy(
        "::", ":", "1:", "aB9f:", "0:0:0:", "7", "1.2.3.4", ".", "255", "01", most=7
    )
)
def test_ip_version(spark, values):
    edge_cases = [
        "1:2:3:4:5:6:7::",
        "1:2:3:4:5:6:7:8::",
        "1:2:3:4:5:6:1.2.3.4",
        "256.1.1.1",
        None,
    ]
    assert_matches_reference(
        spark, formats.ip_version("value"), ip_version, values + edge_cases
    )


@batch_settings
@given(
    text_batch_strategy("a", "B%", "@x.Y", "@", ".", "-", " ", "N <", ">", "é", most=6)
)
def test_email_address(spark, values):
    edge_cases = [
        "a" * 2044 + "@b.c",
        "a" * 2045 + "@b.c",
        "a." * 50_000 + "a@b.c",
        "a@b.c\n",
    ]
    assert_matches_reference(
        spark, formats.email_address("value"), email_address, values + edge_cases
    )


@batch_settings
@given(
    text_batch_strategy(
        "[",
        "]",
        "{",
        "}",
        '"k":',
        '"s"',
        "1",
        "0",
        ",",
        " ",
        "null",
        "NaN",
        "'",
        most=5,
    )
)
def test_is_json(spark, values):
    edge_cases = ['{"a": 1, "a": 2}', "1e999", '"\t"', "1,2", None]
    assert_matches_reference(spark, is_json("value"), holds_json, values + edge_cases)


@batch_settings
@given(text_batch_strategy("A", "b+", "9/z", "=", "-", " ", most=6))
def test_base64_length(spark, values):
    assert_matches_reference(
        spark, formats.base64_length("value"), base64_length, values
    )


@batch_settings
@given(
    text_batch_strategy(
        "1", "07", ".", ".125", " ", "k", "E", "i", "B", "bit", "MiB", "-", most=5
    )
)
def test_byte_size(spark, values):
    edge_cases = [
        f"{2**63 - 1}",
        f"{2**63}",
        f"{2**66 - 1} bit",
        f"7.{'9' * 60} EiB",
        f"0.{5**60:060d} EiB",
        "0" * 50 + "1",
        "9" * 50,
        "9" * 20 + "eb",
    ]
    assert_matches_reference(
        spark, formats.byte_size("value"), byte_size, values + edge_cases
    )


@batch_settings
@given(
    text_batch_strategy(
        "a", "B", "ß", "İ", "ǆ", "Ж", "ﬁ", "あ", "1", "'", "-", " ", " ", "😀"
    )
)
def test_title_case(spark, values):
    assert_matches_reference(spark, text.title_case("value"), str.title, values)


@batch_settings
@given(
    text_batch_strategy(
        "a", "😀", ",", " ", "\n", " ", "\u3000", "\u200b", "\x1f", "\x85"
    )
)
def test_strip_and_split_hashtags(spark, values):
    def split_tags(value):
        return list(filter(None, (tag.strip(WHITE_SPACE) for tag in value.split(","))))

    assert_matches_reference(
        spark, text.strip("value"), lambda value: value.strip(WHITE_SPACE), values
    )
    assert_matches_reference(spark, text.split_hashtags("value"), split_tags, values)


def test_timestamp_parsing(spark):
    values = [
        f"{day}T{time_of_day}{utc_offset}"
        for day in (
            "0001-01-01",
            "1582-10-10",
            "2024-02-29",
            "2100-02-29",
            "9999-12-31",
        )
        for time_of_day in ("00:00:00", "23:59:59.999", "12:60:00")
        for utc_offset in ("Z", "-00:00", "+18:01", "-23:59", "+24:00")
    ]

    def parse_epoch_micros(value):
        return parse_or_none(
            lambda s: times.to_epoch_micros(datetime.fromisoformat(s)), value
        )

    assert_matches_reference(
        spark, unix_micros(times.instant("value")), parse_epoch_micros, values
    )


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def accounts(spark, request):
    input_dir = request.getfixturevalue(request.param)
    return input_dir, read_table(spark, input_dir, "account_records").collect()


def test_validates_account_identifiers(spark, accounts):
    input_dir, rows = accounts

    def build_expected_row(row):
        device_id = normalize_uuid(row.device_id)
        uuid_version = device_id and int(device_id[14], 16)
        return (
            row.record_id,
            email_address(row.email),
            ip_version(row.last_ip),
            device_id,
            uuid_version,
        )

    assert_same_rows(
        field_rules.check_identifiers(spark, input_dir), map(build_expected_row, rows)
    )


def test_validates_account_encoded_values(spark, accounts):
    input_dir, rows = accounts

    def build_expected_row(row):
        sizes = base64_length(row.avatar), byte_size(row.upload_quota)
        return row.record_id, holds_json(row.settings), *sizes

    assert_same_rows(
        field_rules.check_encoded_values(spark, input_dir),
        map(build_expected_row, rows),
    )


def test_normalizes_account_display_names(spark, accounts):
    input_dir, rows = accounts

    def build_expected_row(row):
        if row.display_name is None:
            return row.record_id, None, None, None, None, "missing"
        name = row.display_name.strip(WHITE_SPACE)
        status = (
            "string_too_long"
            if len(name) > 50
            else "ok" if name else "string_too_short"
        )
        return row.record_id, name, name.lower(), name.upper(), name.title(), status

    assert_same_rows(
        field_rules.normalize_text(spark, input_dir), map(build_expected_row, rows)
    )
