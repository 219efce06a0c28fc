"""Test every operator on nulls, blank and huge texts, duplicates, extra columns and empty input."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit

from pitchside.llm import (
    bpe,
    decontamination,
    jaccard_join,
    license_scan,
    line_dedup,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
)
from pitchside.llm.queries import QUALITY_METADATA, load_default_ranks
from pitchside.llm.secret_examples import generate_synthetic_findings
from tests.llm.support import create_edge_case_documents, sort_rows, generate_text


def items(docs: DataFrame) -> DataFrame:
    return docs.sparkSession.sql("SELECT 1 AS item_id, 'one' AS text")


def classifier(docs: DataFrame) -> quality_classifier.QualityModel:
    labels = docs.select("doc_id", (length("text") > 3).cast("int").alias("quality"))
    return quality_classifier.fit_classifier(docs, labels, QUALITY_METADATA)


def scanned_for_secrets(docs: DataFrame) -> DataFrame:
    model = secret_scan.fit_secret_model(
        generate_synthetic_findings(docs, 200), epochs=1
    )
    return secret_scan.scan_secrets(docs, model)


# Operators that add columns, each keyed by one of its output columns.
ANNOTATION_TRANSFORMS = {
    "decoded": lambda docs: bpe.decode(
        bpe.encode(docs, load_default_ranks()), load_default_ranks()
    ),
    "component_id": jaccard_join.similarity_classes,
    "base_failed": quality_rules.measure,
    "secrets": scanned_for_secrets,
    "contaminated": lambda docs: decontamination.find_contamination(docs, items(docs)),
    "score": lambda docs: quality_classifier.score_documents(docs, classifier(docs)),
    "licenses": license_scan.scan_licenses,
    "slot": lambda docs: sharding.assign_shards(docs, 3),
    "n_removed_lines": line_dedup.dedupe_lines,
}
FILTER_TRANSFORMS = {
    "near_duplicates": jaccard_join.drop_near_duplicates,
    "quality_rules": quality_rules.filter_documents,
    "contamination": lambda docs: decontamination.drop_contaminated(docs, items(docs)),
    "classifier": lambda docs: quality_classifier.filter_by_quality(
        docs, classifier(docs)
    ),
}


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    long_text = "\n".join(
        f"MIT License one token={generate_text(Random(n), 20)}" for n in range(8_000)
    )
    return create_edge_case_documents(spark, long_text)


@pytest.mark.parametrize("result", ANNOTATION_TRANSFORMS)
def test_annotation_preserves_input_and_overwrites_stale_output_column(docs, result):
    annotated_df = ANNOTATION_TRANSFORMS[result](
        docs.withColumn(result.upper(), lit("stale"))
    )
    rows = annotated_df.collect()
    assert [name.lower() for name in annotated_df.columns].count(result) == 1
    assert all(row[result] != "stale" for row in rows)
    passthrough_rows = ([row[name] for name in docs.columns] for row in rows)
    assert sort_rows(passthrough_rows) == sort_rows(docs.collect())


@pytest.mark.parametrize("name", FILTER_TRANSFORMS)
def test_filter_returns_non_empty_subset_of_input(docs, name):
    filtered_df = FILTER_TRANSFORMS[name](docs)
    assert filtered_df.dtypes == docs.dtypes
    assert set() < set(filtered_df.collect()) <= set(docs.collect())


@pytest.mark.parametrize("name", [*ANNOTATION_TRANSFORMS, "quality_rules"])
def test_empty_input_returns_empty_output(docs, name):
    assert (ANNOTATION_TRANSFORMS | FILTER_TRANSFORMS)[name](
        docs.where("doc_id = -1")
    ).collect() == []
