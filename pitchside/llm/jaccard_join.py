"""Exact Jaccard similarity self-join on word shingles, implemented as a metric-space join.

Pivots partition the sets into Voronoi regions, and sets near a boundary are replicated to
neighbouring regions using triangle inequality bounds. Regions are split recursively until they can
be compared exactly (`pitchside.llm.metric_space`). Splitting is distributed while a region is too
large for one task, and then continues locally within the task.

Unrelated texts are all at distance 1 from any pivot, so pivots cannot separate them. The initial
regions are therefore the connected components of texts that share rare prefix shingles
(`pitchside.llm.shingles`). No similar pair spans two components. A large region that pivots fail
to shrink is joined in tiles of bounded size, with prefix filtering to limit replication.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pitchside.llm.columns import digest, text_or_empty
from pitchside.llm.components import connected_components
from pitchside.llm.frames import aggregate_for_skew_join, stored, with_lookup_columns
from pitchside.llm.metric_space import (
    MIN_SHRINK,
    PIVOT_SAMPLE,
    RegionMembers,
    choose_pivots,
    find_component_roots,
    links,
    split,
)
from pitchside.llm.shingles import profile_texts
from pitchside.sources.scratch import create_temp_folder, workspace

# Each set counts as one unit of load, plus one for every this many bytes of shingles.
_BYTES_PER_LOAD_UNIT = 16_384
_SET_COLUMNS = ["node", "copies", "size", "shingles"]
_PLACEMENT_SCHEMA = (
    "node long, copies long, size long, shingles binary, region string,"
    " left boolean, right boolean, core boolean, parent_load long"
)


class _JoinConfig(NamedTuple):
    """Shingle size, similarity threshold and maximum load per task (in typical-size sets)."""

    shingle_words: int
    min_percent: int
    max_load: int


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    max_region: int = 1024,
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` and ``component_id`` (the component's smallest ``doc_id``).

    Two rows are linked if their shingle sets have a Jaccard similarity of at least ``min_percent``
    percent. A null or blank text has no shingles or links and uses its own id. Duplicate rows are
    counted, and null ids are ignored in the minimum. ``max_region`` only limits the work per task.
    """
    classes = _group_identical_texts(
        docs, _JoinConfig(shingle_words, min_percent, max_region)
    )
    return with_lookup_columns(
        docs,
        digest(text_or_empty()),
        classes.drop("first_id", "class_key"),
        lambda entry: {
            "n_shingles": coalesce(entry.size, lit(0)),
            "n_links": coalesce(entry.n_links, lit(0)),
            "component_id": coalesce(entry.component_id, "doc_id"),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    max_region: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each `similarity_classes` component.

    Only one copy is kept if that row is duplicated. Rows without words have no links and are all
    kept.
    """
    classes = _group_identical_texts(
        docs, _JoinConfig(shingle_words, min_percent, max_region)
    )
    sort_key = struct(isnull("first_id"), "first_id", "text_key")
    representatives = classes.groupBy("class_key").agg(
        F.min(sort_key).text_key.alias("text_key")
    )

    has_words = text_or_empty().rlike(r"\S")
    dedup_window = Window.partitionBy("text_key").orderBy(asc_nulls_last("doc.doc_id"))
    return (
        docs.where(has_words)
        .select(struct("*").alias("doc"), digest(text_or_empty()).alias("text_key"))
        .withColumn("turn", row_number().over(dedup_window))
        .where("turn = 1")
        .join(representatives, "text_key", "left_semi")
        .select("doc.*")
        .union(docs.where(~has_words))
    )


def _group_identical_texts(docs: DataFrame, config: _JoinConfig) -> DataFrame:
    """Return one row per distinct non-blank text, with its similarity class and link count.

    Exact duplicates are aggregated first, before any shuffle.
    """
    if (
        not 0 < config.min_percent <= 100
        or config.shingle_words < 1
        or config.max_load < 2
    ):
        raise ValueError(f"unusable settings for a similarity join: {config}")
    spark = docs.sparkSession
    result_folder = create_temp_folder(spark)
    with workspace(spark):
        distinct_texts = docs.groupBy(text_or_empty().alias("text")).agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
        id_columns = {
            "text_key": digest(col("text")),
            "node": monotonically_increasing_id(),
        }
        texts = stored(distinct_texts.withColumns(id_columns))
        profiles = stored(
            profile_texts(texts, config.shingle_words, config.min_percent)
        )

        matches = stored(_similarity_join(profiles.where(size("prefix") > 0), config))
        roots = connected_components(matches.select("node", "root"))
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        classified = stored(
            profiles.where("size > 0")
            .join(roots, "node", "left")
            .join(link_counts, "node", "left")
            .select(
                *("text_key", "first_id", "size"),
                coalesce("root", "node").alias("class_key"),
                (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            )
        )
        component_ids = aggregate_for_skew_join(
            classified, "class_key", F.min("first_id").alias("component_id")
        )
        result = classified.join(component_ids, "class_key").select(
            *classified.columns, "component_id"
        )
        return stored(result, result_folder)


def _assign_initial_regions(candidates: DataFrame) -> DataFrame:
    """Assign each set a home region: its connected component over shared prefix shingles."""
    postings = candidates.select("node", explode("prefix").alias("shingle"))
    min_nodes = aggregate_for_skew_join(
        postings, "shingle", F.min("node").alias("first")
    )
    roots = connected_components(
        postings.join(min_nodes, "shingle").select("node", "first")
    )
    return candidates.join(roots, "node", "left").selectExpr(
        *_SET_COLUMNS,
        "string(coalesce(root, node)) AS region",
        *(
            "true AS left",
            "true AS right",
            "false AS core",
            "bigint(NULL) AS parent_load",
        ),
    )


def _similarity_join(candidates: DataFrame, config: _JoinConfig) -> DataFrame:
    """Return rows of a ``node``, a ``root`` it is connected to and a partial ``links`` count."""
    members = _assign_initial_regions(candidates)
    leaves = []
    core_links = []
    shrank_too_little = coalesce(
        col("load") > MIN_SHRINK * col("parent_load"), lit(False)
    )
    is_stalled = shrank_too_little | (2 * col("visitor_load") > col("load"))
    while True:
        members = stored(members)
        oversized = stored(
            _compute_region_stats(members).where(col("load") > config.max_load)
        )
        stalled_flags = {
            row[0] for row in oversized.select(is_stalled).distinct().collect()
        }
        leaves.append(
            members.join(oversized, "region", "left_anti") if stalled_flags else members
        )
        members = members.drop("parent_load").join(oversized, "region")
        if True in stalled_flags:
            leaves.append(_build_tiles(members.where(is_stalled), candidates, config))
            core_links.append(_link_core_members(members.where(is_stalled)))
        if False not in stalled_flags:
            break
        members = _split_regions(members.where(~is_stalled), config)

    def join_region(table: pa.Table) -> pa.Table:
        return _summarise_links(table, config.min_percent)

    columns = [*_SET_COLUMNS, "region", "left", "right"]
    regions = reduce(
        DataFrame.union, (leaf.select(columns) for leaf in leaves)
    ).groupBy("region")
    region_links = regions.applyInArrow(join_region, "node long, root long, links long")
    return reduce(DataFrame.union, core_links, region_links)


def _compute_region_stats(members: DataFrame) -> DataFrame:
    load = expr(f"length(shingles) DIV {_BYTES_PER_LOAD_UNIT} + 1")

    def sum_if(value: Column, condition: str) -> Column:
        return F.sum(when(expr(condition), value).otherwise(0))

    return members.groupBy("region").agg(
        F.sum(load).alias("load"),
        F.max("parent_load").alias("parent_load"),
        count_if("left").alias("residents"),
        sum_if(load, "left AND NOT core").alias("rim_load"),
        sum_if(load, "core").alias("core_load"),
        sum_if(load, "NOT left").alias("visitor_load"),
        sum_if(col("copies"), "core").alias("core_copies"),
        F.min(when(col("core"), col("node"))).alias("core_root"),
    )


def _split_regions(members: DataFrame, config: _JoinConfig) -> DataFrame:
    """Split regions into subregions, processing each region in hash-partitioned slices.

    The pivot sample is replicated to every slice, so all slices choose the same pivots.
    """
    n_slices = ceil(col("load") / config.max_load)
    node_hash = xxhash64("node", "region")
    sliced = members.withColumns(
        {"slice": pmod(node_hash, n_slices), "is_sample": lit(False)}
    )
    is_sampled = pmod(node_hash, greatest("residents", lit(1))) < PIVOT_SAMPLE
    sample = members.where(col("left") & is_sampled)
    replicated_sample = sample.withColumn(
        "slice", explode(sequence(lit(0), n_slices - 1))
    )

    def split_slice(table: pa.Table) -> pa.Table:
        return pa.concat_tables(_assign_subregions(table, 1 - config.min_percent / 100))

    combined = sliced.union(replicated_sample.withColumn("is_sample", lit(True)))
    return combined.groupBy("region", "slice").applyInArrow(
        split_slice, _PLACEMENT_SCHEMA
    )


def _assign_subregions(table: pa.Table, radius: float) -> Iterator[pa.Table]:
    is_sample = table["is_sample"].to_numpy()
    sample = table.filter(is_sample).sort_by("node")
    members = table.filter(~is_sample)
    pivots = choose_pivots(RegionMembers.of(sample), radius)
    for subregion_id, placement in enumerate(
        split(RegionMembers.of(members), pivots, radius)
    ):
        n_rows = len(placement.rows)
        yield pa.table(
            {
                **{name: members[name].take(placement.rows) for name in _SET_COLUMNS},
                "region": pa.repeat(f"{table['region'][0]}/{subregion_id}", n_rows),
                "left": placement.left,
                "right": placement.right,
                "core": placement.core,
                "parent_load": pa.repeat(table["load"][0], n_rows),
            }
        )


def _build_tiles(
    members: DataFrame, candidates: DataFrame, config: _JoinConfig
) -> DataFrame:
    """Partition regions that pivots cannot shrink into slices, and pair the slices into tiles.

    Slices are numbered by role: non-core home members (rim), then core members, then replicas from
    other regions (visitors). Core-core and visitor-visitor pairs need no tile. Otherwise, a set is
    only paired with slices that share one of its prefix shingles, so sparse regions scale linearly.
    """
    n_rim, n_core, n_visitor = (
        ceil(2 * col(f"{role}_load") / config.max_load)
        for role in ("rim", "core", "visitor")
    )
    first_slice = (
        when(col("core"), n_rim).when(col("left"), 0).otherwise(n_rim + n_core)
    )
    n_slices = when(col("core"), n_core).when(col("left"), n_rim).otherwise(n_visitor)
    n_skipped = when(col("left") & ~col("core"), 0).otherwise(n_slices)
    own_slice = first_slice + pmod(xxhash64("node"), n_slices)
    other_slice = col("other")

    postings = (
        members.select("region", "node", own_slice.alias("slice"))
        .join(candidates.select("node", "prefix"), "node")
        .select("region", "node", "slice", explode("prefix").alias("shingle"))
        .withColumn("key", xxhash64("region", "shingle"))
    )
    slices_by_key = aggregate_for_skew_join(
        postings, "key", sort_array(collect_set("slice")).alias("slices")
    )
    slices_by_node = (
        postings.join(slices_by_key, "key")
        .groupBy("region", "node")
        .agg(array_distinct(flatten(collect_set("slices"))).alias("others"))
    )
    target_slices = F.filter(
        "others",
        lambda slice_id: ~slice_id.between(first_slice, first_slice + n_skipped - 1),
    )
    replicated = members.join(slices_by_node, ["region", "node"]).withColumn(
        "other", explode(target_slices)
    )
    return replicated.withColumns(
        {
            "region": concat_ws(
                ":",
                "region",
                least(own_slice, other_slice),
                greatest(own_slice, other_slice),
            ),
            "left": own_slice <= other_slice,
            "right": own_slice >= other_slice,
        }
    )


def _link_core_members(members: DataFrame) -> DataFrame:
    """Return links within each core, which the triangle inequality implies without comparison."""
    return members.where("core").select(
        "node", "core_root", col("core_copies") - col("copies")
    )


def _summarise_links(table: pa.Table, min_percent: int) -> pa.Table:
    """Self-join one region and aggregate the matching pairs into a root and link count per node."""
    table = table.sort_by("node")
    members = RegionMembers.of(table)
    copies = table["copies"].to_numpy()
    node_pairs = np.hstack([np.empty((2, 0), np.int64), *links(members, min_percent)])
    index_pairs = np.searchsorted(members.node, node_pairs)
    link_counts = np.bincount(
        index_pairs.ravel(), copies[index_pairs[::-1].ravel()], len(copies)
    ).astype(np.int64)
    roots = members.node[find_component_roots(len(copies), index_pairs)]
    return pa.table({"node": members.node, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
