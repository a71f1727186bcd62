"""Test that tree encoding matches tiktoken's token ids and decoding restores the input bytes."""

import random
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from postloom.llm import byte_bpe, queries
from postloom.llm.arrays import lengths_to_offsets
from postloom.llm.bpe_tree import TreeEncoder
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    sha256_hex,
    create_documents_df,
    make_numbered_docs,
    stored_rows,
    text_of,
)

BYTE_STRINGS = st.text("abc", max_size=30).map(str.encode)


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.load_ranks(spark, queries.RANK_FILE)


def build_tiktoken_encoder(ranks: dict[bytes, int]):
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("own", **options).encode_ordinary


@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
    BYTE_STRINGS,
    BYTE_STRINGS,
    BYTE_STRINGS,
)
@settings(deadline=None, max_examples=300)
def test_join_is_associative_and_matches_standard_bpe_for_any_ranks(merges, a, b, c):
    tokens = [bytes([value]) for value in range(256)] + [
        merge.encode() for merge in merges
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoder = TreeEncoder(ranks)

    def encode_leaf(piece: bytes):
        data = np.frombuffer(piece, np.uint8)
        return data, encoder.by_halves(data, lengths_to_offsets([len(data)]))

    def join(left, right):
        data, markers = map(np.concatenate, zip(left, right))
        return data, encoder.join(
            data, markers, lengths_to_offsets([len(left[0]), len(right[0])])
        )

    x, y, z = map(encode_leaf, (a, b, c))
    for data, markers in (join(join(x, y), z), join(x, join(y, z))):
        assert (
            markers.tolist()
            == encoder.by_merging(data, lengths_to_offsets([len(data)])).tolist()
        )
    pieces = [a, b, a, a + b + c, c * 5]
    expected = [build_tiktoken_encoder(ranks)(piece.decode()) for piece in pieces]
    assert encoder.encode(pa.array(pieces)).to_pylist() == expected


def test_round_trips_edge_cases_long_pieces_and_all_characters(spark, ranks):
    rng = random.Random(0)
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    texts = [
        "<|endoftext|> it's  I'LL \r\n\r\n  x \x1c \x85 \xa0  y  ",
        "a" * 100_001,
        "".join(rng.choices("aehnt", k=20_000)),
        " " * 3000 + "!" * 3001,
        "".join(f"{char}{rng.choice('a1 .')}" for char in assigned),
    ]
    rows = EDGE_CASE_DOCS + make_numbered_docs(texts)
    tiktoken_encode = build_tiktoken_encoder(ranks.value)
    expected = [
        (row["doc_id"], tiktoken_encode(text_of(row)), text_of(row).encode())
        for row in rows
    ]
    docs_df = create_documents_df(spark, rows)
    assert_same_rows(byte_bpe.decode(byte_bpe.encode(docs_df, ranks), ranks), expected)
    assert_same_rows(byte_bpe.round_trip(docs_df, ranks), expected)


def test_decodes_unknown_ids_to_null_and_null_array_to_empty_bytes(spark, ranks):
    rows = [(1, [0, 10**6]), (2, [None]), (3, None), (4, [ranks.value[b"a"]])]
    decoded_df = byte_bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), ranks
    )
    assert_same_rows(
        decoded_df.drop("ids"), [(1, None), (2, None), (3, b""), (4, b"a")]
    )


def test_handles_empty_input(spark, ranks):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(create_documents_df(spark, []), ranks), ranks
        ).collect()
        == []
    )


def test_ranks_must_cover_every_byte(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe.load_ranks(spark, "ranks", str(tmp_path))


def test_round_trips_generated_documents(spark, data_dir, ranks):
    rows = stored_rows(data_dir)
    tiktoken_encode = build_tiktoken_encoder(ranks.value)
    assert_same_rows(
        queries.token_round_trip(spark, data_dir),
        [
            (
                row["doc_id"],
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(row["text"]),
            )
            for row, ids in zip(rows, map(tiktoken_encode, map(text_of, rows)))
        ],
    )
