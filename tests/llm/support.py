"""Test helpers for building small synthetic corpora and inspecting results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Synthetic edge cases: null, blank, non-ASCII, unusual whitespace and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE École Kelvin İstanbul ΟΔΟΣ.Α",
    "a b c\x1cd\x85e f\x00g",
    "😀 漢字かな ß́ x\n\n\ny\r\n",
]
# Names that collide with the operators' output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "value",
        "entry",
        "lookup_key",
        "text_key",
        "doc",
        "row",
        "node",
        "region",
        "group",
    ),
    *("rank", "turn", "words", "others", "draw", "label", "count", "a.b c"),
)


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_sample_rows(scale: str, table: str) -> list[dict]:
    """Read a sample table as a list of dicts, without Spark."""
    return pq.read_table(Path(data_dir(scale), f"{table}.parquet")).to_pylist()


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create documents with a fixed language and source, numbered from 0 unless ids are given."""
    texts = list(texts)
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text or ""),
        }
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    ).repartition(3)


def create_edge_case_documents(spark: SparkSession, long_text: str) -> DataFrame:
    """Create documents from `EDGE_CASE_TEXTS`, a duplicated ``long_text`` row and a null row.

    Each name in `CONFLICTING_COLUMN_NAMES` is added as an extra column.
    """
    texts = [*EDGE_CASE_TEXTS, long_text, long_text]
    docs = documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 99, 99])
    null_row_df = spark.createDataFrame(pa.Table.from_pylist([{}], DOCUMENTS_SCHEMA))
    return docs.union(null_row_df).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def generate_text(rng: Random, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate a text of ``num_words`` random synthetic words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def index_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect a mapping from ``doc_id`` to a column's value, or to a tuple for several columns."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
