"""Tests that the Jaccard similarity join matches a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pitchside.llm import metric_space
from pitchside.llm.components import connected_components
from pitchside.llm.jaccard_join import drop_near_duplicates, similarity_classes
from pitchside.llm.queries import near_duplicate_classes
from pitchside.llm.shingles import compute_shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    data_dir,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
)

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_similar_pairs(
    texts: dict[int, str | None], min_percent: int = 75
) -> list[tuple[int, int]]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in sorted(texts.items())}
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    return [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= min_percent * len(shingle_sets[a] | shingle_sets[b])
    ]


def brute_force_components(
    texts: dict[int, str | None], min_percent: int = 75
) -> dict[int, tuple]:
    components = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    for a, b in brute_force_similar_pairs(texts, min_percent):
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {
        n: (len(shingles(text)), min(components[n]), degrees[n])
        for n, text in texts.items()
    }


def mutate_text(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng, 1)
    return " ".join(words)


def generate_mixed_corpus() -> list[str | None]:
    """Generate a dense cluster, a long chain, texts with a shared prefix, and exact duplicates."""
    rng = Random(2)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 90)
    chain_words = generate_text(rng, 700).split()
    texts = [
        mutate_text(rng, original, rng.choice([1, 1, 1, 2, 3, 5])) for _ in range(70)
    ]
    texts += [" ".join(chain_words[i : i + 80]) for i in range(0, 600, 8)]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(40)]
    texts += [generate_text(rng, rng.randint(1, 60)) for _ in range(30)]
    texts += [
        original,
        original,
        original.upper(),
        f" {original}\n",
        "A b",
        "a  B",
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("max_region", "percent"), [(1024, 75), (16, 75), (40, 50), (1024, 100)]
)
def test_components_and_link_counts_match_brute_force(spark, max_region, percent):
    texts = generate_mixed_corpus()
    result_df = similarity_classes(
        documents(spark, texts), min_percent=percent, max_region=max_region
    )
    assert index_by_doc_id(result_df, *RESULT_COLUMNS) == brute_force_components(
        dict(enumerate(texts)), percent
    )


def test_dense_cluster_and_long_chain_each_form_one_component(spark):
    rng = Random(6)
    original = generate_text(rng, 300)
    chain_words = [f"r{i}" for i in range(4_900)]
    near_duplicates = [f"{original} w{i}" for i in range(600)]
    chain = [" ".join(chain_words[i : i + 80]) for i in range(0, 4_800, 8)]
    actual = index_by_doc_id(
        similarity_classes(documents(spark, near_duplicates + chain), max_region=64),
        *RESULT_COLUMNS,
    )
    assert {actual[doc_id][1:] for doc_id in range(600)} == {(0, 599)}
    assert [actual[doc_id][1:] for doc_id in range(600, 1200)] == [
        (600, n_links) for n_links in (1, *[2] * 598, 1)
    ]


def test_sample_data_matches_brute_force(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows("sf0.001", "documents")
    }
    assert index_by_doc_id(
        near_duplicate_classes(spark, data_dir("sf0.001")), *RESULT_COLUMNS
    ) == brute_force_components(texts)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(8)]
    texts = [" ".join(words), " ".join(words[:7]), " ".join(words[2:])]
    assert index_by_doc_id(
        similarity_classes(documents(spark, texts)), "component_id"
    ) == {0: 0, 1: 0, 2: 2}


def test_keeps_one_row_per_component(spark):
    text = generate_text(Random(3), 100)
    texts = [text, text, text, text + " more", None, "", "alone"]
    deduped_df = drop_near_duplicates(
        documents(spark, texts, ids=[None, 4, 4, 9, 1, 1, None])
    )
    expected = [(4, text), (1, None), (1, ""), (None, "alone")]
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def build_members(texts: list[str]) -> metric_space.RegionMembers:
    shingle_sets = compute_shingle_sets(pa.array(texts), 5)
    all_true = np.ones(len(texts), bool)
    return metric_space.RegionMembers(
        np.arange(len(texts)), shingle_sets.lengths, all_true, all_true, shingle_sets
    )


def test_recursion_within_task_emits_each_link_once():
    texts = [text for text in generate_mixed_corpus() if shingles(text)]
    edges = np.hstack(list(metric_space.links(build_members(texts), 75)))
    assert sorted(map(tuple, np.sort(edges, axis=0).T)) == brute_force_similar_pairs(
        dict(enumerate(texts))
    )


def test_pivots_partition_clusters_without_replicating_rows():
    rng = Random(4)
    originals = [generate_text(rng, 200) for _ in range(4)]
    members = build_members([mutate_text(rng, text, 1) for text in originals * 6])
    regions = metric_space.split(
        members, metric_space.choose_pivots(members, 0.25), 0.25
    )
    assert [list(region.rows) for region in regions] == [
        list(range(n, 24, 4)) for n in range(4)
    ]
    assert all(region.core.all() for region in regions)


def test_connected_components_handles_long_shuffled_path(spark):
    path = Random(5).sample(range(200), 200)
    edges_df = spark.createDataFrame(
        [*zip(path, path[1:]), (900, 901), (7, 7)], "a long, b long"
    )
    expected = {**dict.fromkeys(range(1, 200), 0), 901: 900}
    assert dict(connected_components(edges_df).collect()) == expected
