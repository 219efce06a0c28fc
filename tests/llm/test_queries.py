"""Tests for the predefined queries and the corpus pipeline on sample and synthetic data."""

from __future__ import annotations

import hashlib
import zlib
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pitchside.llm import queries
from pitchside.llm.frames import stored
from pitchside.plans.sql_definitions import load_definitions
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_edge_case_documents,
    index_by_doc_id,
    data_dir,
    generate_text,
    read_sample_rows,
)
from tests.llm.test_bpe import REFERENCE_ENCODING
from tests.support import assert_same_rows

DEFINITIONS = load_definitions(Path(queries.__file__).parent)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def write_corpus(corpus_dir: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("name", ["benchmark_overlap", "near_duplicate_classes"])
def test_query_matches_sql_definition(spark, name):
    corpus_dir = data_dir("sf0.01")
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
        )
    assert_same_rows(
        getattr(queries, name)(spark, corpus_dir).toArrow(),
        connection,
        DEFINITIONS[name],
    )


def test_token_digests_match_reference_encoder(spark):
    digests_df = queries.token_round_trip(spark, data_dir("sf0.01"))
    actual = index_by_doc_id(digests_df, "n_tokens", "ids_sha256", "decoded_sha256")
    for row in read_sample_rows("sf0.01", "documents"):
        token_ids = np.array(REFERENCE_ENCODING.encode_ordinary(row["text"]), "<u4")
        expected = (
            len(token_ids),
            sha256(token_ids.tobytes()),
            sha256(row["text"].encode()),
        )
        assert actual[row["doc_id"]] == expected


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(1)
    clean = [generate_text(rng, 200) for _ in range(40)]
    low_quality = [generate_text(rng, 200).replace(" ", "### ") for _ in range(20)]
    passage = generate_text(rng, 60)
    item_text = generate_text(rng, 30)
    near_duplicate = clean[0].replace(" ", " new ", 1)
    texts = [
        *clean[:37],
        *low_quality,
        f"{passage}\n{clean[37]}",
        f"{clean[38]}\n{passage}",
    ]
    texts += [clean[1], near_duplicate, f"{clean[39]} {item_text}"]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[{"doc_id": n, "text": text} for n, text in enumerate(texts)],
        labels=[{"doc_id": n, "quality": int(n < 37)} for n in range(10, 50)],
        benchmark=[{"item_id": 1, "text": item_text}],
    )
    expected = dict(enumerate(clean[:37])) | {57: texts[57], 58: clean[38]}
    assert index_by_doc_id(
        corpus_pipeline.run(spark, corpus_dir), "token_ids", "round_trips"
    ) == {
        doc_id: (REFERENCE_ENCODING.encode_ordinary(text), True)
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("rows", [0, 100])
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tmp_path, rows):
    corpus_dir = write_corpus(tmp_path)
    input_df = create_edge_case_documents(spark, "x" * 50_000).limit(rows)
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    docs = input_df
    for _, stage in filter_stages:
        docs = stored(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
    encoded = encode(spark, docs, corpus_dir).collect()
    assert len(encoded) == input_df.distinct().count() and all(
        row.round_trips for row in encoded
    )
