"""Synthetic text and small document tables for the corpus tests."""

import random
from itertools import product
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import assert_same_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_metadata bar copies count described digest document fold high host keep key length line list"
    " locator lot n_tokens path piece position probability quality_score range rank root score"
    " shard shared size slice spans start tokens topic"
).split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu ve zo".split()
_WORDS = ["".join(parts) for parts in product(_SYLLABLES, repeat=3)]
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def generate_prose(seed, n_words: int = 120) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = rng.choice(
            ["the", "of", "and", "to", "in"] if rng.random() < 0.3 else _WORDS
        )
        if not words or words[-1].endswith("."):
            word = word.capitalize()
        words.append(word + rng.choices(["", ",", "."], [85, 7, 8])[0])
    return " ".join(words)


def apply_random_edits(text: str, seed, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(_WORDS)
    return " ".join(words)


def make_document_table(rows) -> pa.Table:
    """Build an Arrow table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return pa.Table.from_pylist(
        [
            dict(zip(DOCUMENT_SCHEMA.names, (*row, len(row[1] or ""))))
            for row in padded_rows
        ],
        DOCUMENT_SCHEMA,
    )


def make_partitioned_df(spark, table: pa.Table):
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def make_documents_df(spark, rows):
    return make_partitioned_df(spark, make_document_table(rows))


def write_table(data_dir, name: str, table: pa.Table) -> str:
    pq.write_table(table, Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def assert_matches_document_sql(result_df, sql: str, data_dir) -> None:
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(data_dir, "documents.parquet"))
        )
        expected = connection.sql(sql)
        dtypes = [
            str(dtype).lower().replace("varchar", "string") for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, dtypes))
        assert_same_rows(result_df, expected.fetchall())


def make_edge_case_texts() -> list[str | None]:
    """Return null, blank, mixed-whitespace, non-ASCII mixed-case, duplicate and very long texts."""
    long_text = "\n".join(generate_prose(f"long {line}", 40) for line in range(2000))
    return [
        None,
        "",
        " \t\n\r\v\f",
        "one",
        "ONE",
        " one ",
        "one two three four",
        "one\ttwo\vthree\r\nfour",
        "one\u00a0two three four",
        "École Straße İ 😀 \u3000end",
        "école Straße İ 😀 \u3000END",
        "École STRAßE İ 😀 \u3000END",
        long_text,
        apply_random_edits(long_text, 1, 50),
        *[generate_prose("copied")] * 3,
    ]
