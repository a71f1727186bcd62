"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row node count col pos size score spans kept copies data words group weight target "
    "quality metadata ids text_sha256 a.b"
).split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu än ét".split()

    def random_word() -> str:
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    return " ".join(random_word() + rng.choice(["."] + [""] * 9) for _ in range(words))


def make_doc(doc_id: int | None, text: str | None, lang="xx", source="web") -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_numbered_docs(texts: Iterable[str | None], start_id: int = 100) -> list[dict]:
    return [make_doc(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


# Nulls in each column, empty, blank and very long texts, a duplicate row and a duplicate id.
EDGE_CASE_DOCS = [
    make_doc(1, None),
    make_doc(2, ""),
    make_doc(3, " \n\t "),
    make_doc(None, prose(4)),
    make_doc(None, None, None, None),
    make_doc(5, prose(5), lang=None),
    make_doc(6, prose(6), source=None),
    *[make_doc(7, prose(7))] * 2,
    make_doc(8, prose(8)),
    make_doc(8, prose(9)),
    make_doc(10, prose(10, 40_000)),
    make_doc(11, "\U0001f600 \0 ß İ 語"),
    make_doc(-12, "x" * 5000),
]


def create_documents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a two-partition DataFrame from `rows`, with extra columns to test name collisions."""
    df = spark.createDataFrame(
        pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA)
    ).coalesce(2)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def add_conflicting_columns(rows: Iterable[dict]) -> list[dict]:
    """Return `rows` with the extra columns that `create_documents_df` adds."""
    return [row | dict.fromkeys(CONFLICTING_COLUMNS, "extra") for row in rows]


def stored_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def text_of(row: dict) -> str:
    return row["text"] or ""


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()
