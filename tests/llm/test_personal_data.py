"""Detected PII entities match the reference regexes, and terms are redacted by disclosure risk.

All names, addresses and numbers here are synthetic test data.
"""

import re

import pytest

from postloom.llm import queries
from postloom.llm.personal_data import sanitise
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    sha256_hex,
    make_doc,
    create_documents_df,
    make_numbered_docs,
    prose,
    stored_rows,
    text_of,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_entity(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        return 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_entities(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_entity(kind, match[0])
    ]


def test_entities_match_reference_on_edge_cases(spark):
    texts = [
        "\U0001f600\U0001f600 a@b.c_d@e.f x@y a@@b.c é@b.c q@r.s. +u@v-w.x",
        "1.2.3.4.5.6.7.8 256.1.1.1.2 0000001.2.3.255 99999999999.1.1.1 1.2.3",
        "4111 1111-1111 1111, 4111111111111112, 4111111111111111 1, 4111  1111 1111 1111",
        "+1 (555) 010-0000. +12345678 +1234567890123456 +1.20.30.40 555 +4222222222222",
        " ".join(f"user{n}@example.com" for n in range(2000)),
    ]
    rows = EDGE_CASE_DOCS + make_numbered_docs(texts) + make_numbered_docs(texts[:1])
    expected = [
        (row["doc_id"], *entity)
        for row in rows
        for entity in find_reference_entities(text_of(row)) or [(None, None, None)]
    ]
    # Hard-code the expected span: the reference regexes would take minutes on runs this long.
    rows.append(make_doc(99, "1" * 100_000 + " a@" + "b." * 20_000))
    expected.append((99, "email", 100_001, 140_002))
    spans_df = sanitise(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "inline_outer(spans)"
    )
    entities_df = spans_df.filter("kind IS DISTINCT FROM 'term'")
    assert_same_rows(entities_df.select("doc_id", "kind", "start", "end"), expected)


def test_terms_are_generalised_or_removed_by_disclosure_risk(spark):
    background = f"write to or ask for the market at home {prose(1)} " * 40
    expected = {
        "write to Xylia at ann@example.com": "write to  at [email]",
        "ask Xylia or Marlow at ANN@example.com": "ask  or ma* at [email]",
        "ann@example.com for Xylia \U0001f600": "[email] for  \U0001f600",
        "ask for xylia at home": "ask for  at home",
        "ask Quorra at +1 20.30.40.50 home": "ask  at [phone] home",
        f"write to 10.0.0.1 or Zed {background}": f"write to [ip] or Zed {background}",
        "Zed " * 50: "Zed " * 50,
        None: "",
    }
    actual = (
        sanitise(create_documents_df(spark, make_numbered_docs(expected)))
        .sort("doc_id")
        .collect()
    )
    assert [row.sanitised_text for row in actual] == list(expected.values())


def test_invalid_matches_do_not_truncate_entity_context(spark):
    # The names, numbers and addresses are synthetic.
    expected = {
        "Xylia Quorra, order 12: card 4111 1111 1111 1111": " , order 12: card [card]",
        "card 5555 5555 5555 4444, 12/30, Ysolde": "card [card], 12/30, ",
        f"Wexu {'12,' * 18}4222222222222{',12' * 18} Oqbar": f" {'12,' * 18}[card]{',12' * 18} ",
        "Jorvik 300.1.1.1 or 10.0.0.1": " 300.1.1.1 or [ip]",
        "+1 555 010 0000 or +12 30 Uxmal": "[phone] or +12 30 ",
    }
    background = f"order 12 or card 30 300.1.1.1 {prose(1)} " * 40
    actual = (
        sanitise(
            create_documents_df(spark, make_numbered_docs([*expected, background]))
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.sanitised_text for row in actual] == [*expected.values(), background]


def test_context_window_is_sixty_code_points_on_each_side(spark):
    # The names and card numbers are synthetic.
    def surround_with_names(left: str, card: str, right: str, distance: int) -> str:
        gap = ",12,".center(distance, "\U0001f600")
        return f"\U0001f600 {left}{gap}{card}{gap}{right} \U0001f600"

    near_text = surround_with_names("Xylia", "4111111111111111", "Uxmal", 55)
    far_text = surround_with_names("Quorr", "5555555555554444", "Ysold", 56)
    rows = make_numbered_docs([near_text, far_text, f"12 {prose(1)} " * 40])
    actual = (
        sanitise(create_documents_df(spark, rows + rows[:1])).sort("doc_id").collect()
    )
    expected_near = surround_with_names("", "[card]", "", 55)
    expected_far = surround_with_names("Quorr", "[card]", "Ysold", 56)
    assert [row.sanitised_text for row in actual[:3]] == [
        expected_near,
        expected_near,
        expected_far,
    ]


def test_duplicates_do_not_trigger_redaction_in_other_documents(spark):
    duplicates = [
        "Xylia ann@example.com",
        *(f"Quorra{separator} bob@example.com" for separator in ",;:"),
    ] * 50
    rows = make_numbered_docs([*duplicates, f"Xylia {'Quorra ' * 12}{prose(1, 2000)}"])
    actual = sanitise(create_documents_df(spark, rows)).sort("doc_id").collect()
    assert [len(row.spans) for row in actual] == [2] * len(duplicates) + [0]


@pytest.mark.parametrize("texts", [[], ["1.2.3.4"]])
def test_handles_empty_input_and_entity_without_context(spark, texts):
    actual = sanitise(create_documents_df(spark, make_numbered_docs(texts))).collect()
    assert [row.sanitised_text for row in actual] == ["[ip]"] * len(texts)


def test_entities_match_reference_on_generated_documents(spark, data_dir):
    results_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, data_dir).collect()
    }
    for row in stored_rows(data_dir):
        entities, result = find_reference_entities(row["text"]), results_by_id.pop(
            row["doc_id"]
        )
        serialised = ",".join(":".join(map(str, entity)) for entity in entities)
        counts = [
            sum(entity[0] == kind for entity in entities) for kind in REFERENCE_PATTERNS
        ]
        assert result[1:6] == (*counts, sha256_hex(serialised))
        assert result.spans.startswith(serialised) and bool(result.spans) == bool(
            entities
        )
    assert not results_by_id
