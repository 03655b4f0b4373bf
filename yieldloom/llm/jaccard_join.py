"""Self-join documents on the Jaccard similarity of their word n-grams, returning duplicate classes and link counts.

Documents with identical shingle sets are deduplicated into one node. Chosen Path hashing groups candidate nodes into
clusters. Each cluster is then verified exactly, one block pair at a time, so there are no false positives or
double-counted links. Pairs are only materialized within a task, which outputs one row per node.

Each large cluster is assigned a centroid. The sets within half the maximum distance of it form the core and are all
linked by the triangle inequality. Their links are counted without comparison, so close duplicates take linear time.
In an oversized cluster, the remaining (fringe) sets are compared only with blocks sharing one of their rarer shingles.

When only classes are needed, sets already known to be connected are not compared. The core of an oversized cluster
is then the largest class found by within-block comparisons, so less similar duplicates also take linear time.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.llm.block_filter import find_candidate_blocks
from yieldloom.llm.chosen_path import JoinSettings, find_candidate_edges
from yieldloom.llm.components import connected_components, local_connected_components
from yieldloom.llm.shingles import (
    SKETCH_SCHEMA,
    count_shared_shingles,
    compute_sketches,
    build_shingle_sets,
)
from yieldloom.llm.texts import map_texts, lengths_to_offsets
from yieldloom.operators.joins import Lookup, lookup_join
from yieldloom.session import materialize

# Approximate number of sets sampled per cluster. The centroid contains the shingles found in a majority of them.
CENTRE_SAMPLE_SIZE = 32

# Random blocking rounds used to find an oversized cluster's largest class. Later rounds connect earlier rounds' blocks.
RANDOM_BLOCKING_ROUNDS = 2


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if their similarity is at least the threshold. ``n_links`` counts a document's
    matches, including exact duplicates, and ``class_id`` is the smallest id in its connected component.
    Empty and null texts are duplicates of each other. Rows with a null id are dropped. Rows that share an id are
    treated as one document, with one of their texts chosen deterministically. Other columns are ignored.
    """
    return _similarity_join(docs, settings, count_links=True)


def near_duplicate_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` as in ``jaccard_join``, skipping comparisons only needed for link counts."""
    return _similarity_join(docs, settings, count_links=False).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` class, with its columns unchanged.

    Rows that share an id are kept or dropped together. Rows with a null id are kept.
    """
    duplicate_ids = (
        near_duplicate_classes(docs, settings)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long"))
    return lookup_join(rows, duplicate_ids, ["doc_id"], "left_anti").select("row.*")


def _similarity_join(
    docs: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Run the self-join. Without ``count_links``, ``n_links`` is inexact and only ``n_links > 0`` is meaningful."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    sketch = map_texts(
        partial(compute_sketches, settings.shingle_words, settings.seed), SKETCH_SCHEMA
    )
    sketches = materialize(
        texts.select("doc_id", sketch.alias("sketch"))
        .groupBy("doc_id")
        .agg(F.min("sketch").alias("sketch"))
        .select("doc_id", "sketch.*")
    )
    distinct_sets = materialize(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            *(F.any_value(name).alias(name) for name in ("n_shingles", "signature")),
        )
    )
    nodes = distinct_sets.drop("signature")
    members = nodes.join(
        connected_components(find_candidate_edges(distinct_sets, settings)), "node"
    )
    clusters = _with_cores(_with_shingles(members, texts, settings), settings)
    if not count_links:
        clusters = _with_connected_cores(clusters, settings)
    verified_edges = materialize(_compare_clusters(clusters, settings))
    linked_sets = (
        nodes.join(
            verified_edges.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .filter("copies > 1 OR n_links > 0")
        .join(connected_components(verified_edges), "node", "left")
        .selectExpr(
            "digest",
            "coalesce(component, node) AS class_id",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
        )
    )
    return lookup_join(
        sketches.select("doc_id", "digest"), linked_sets, ["digest"]
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _with_shingles(
    members: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Add the full shingle set to each cluster member and materialize the result."""
    shingle_set = map_texts(
        partial(build_shingle_sets, settings.shingle_words),
        "digest binary, shingles array<long>",
    )
    matching_shingles = F.when(
        F.col("set.digest") == F.col("digest"), F.col("set.shingles")
    )
    return materialize(
        lookup_join(
            texts.withColumnRenamed("doc_id", "node"), members, ["node"], "inner"
        )
        .withColumn("set", shingle_set)
        .groupBy("node", "component", "copies", "n_shingles")
        .agg(F.first(matching_shingles, ignorenulls=True).alias("shingles"))
    )


def _n_blocks(settings: JoinSettings, condition: Column) -> Column:
    n_sets = F.count_if(condition)
    n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
    return F.ceil(
        F.greatest(n_sets / settings.block_sets, n_shingles / settings.block_shingles)
    )


def _is_oversized_cluster(settings: JoinSettings) -> Column:
    return F.col("fringe_blocks") > max(settings.unfiltered_blocks, 1)


def _with_cores(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Flag the core sets of multi-block clusters as ``in_core``. Results are exact for any choice of centroid."""
    sizes = sets.groupBy("component").agg(
        F.count("*").alias("size"), _n_blocks(settings, F.lit(True)).alias("blocks")
    )
    centroids = (
        lookup_join(sets, sizes.filter("blocks > 1"), ["component"], "inner")
        .filter(F.pmod(F.xxhash64("node"), "size") < CENTRE_SAMPLE_SIZE)
        .withColumn("voters", F.count("*").over(Window.partitionBy("component")))
        .select("component", "voters", F.explode("shingles").alias("shingle"))
        .groupBy("component", "voters", "shingle")
        .count()
        .filter("2 * count > voters")
        .groupBy("component")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    n_shared = F.array_size(F.array_intersect("shingles", "centre"))
    in_core = (
        n_shared / (F.col("n_shingles") + F.array_size("centre") - n_shared)
        > (1 + settings.threshold) / 2
    )
    flagged = lookup_join(sets, centroids, ["component"]).withColumn(
        "in_core", in_core.eqNullSafe(True)
    )
    return materialize(flagged.drop("centre"))


def _with_connected_cores(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Replace the core of each oversized cluster with the largest class found by random blocking.

    Core sets are connected but not necessarily pairwise linked. Missed sets stay in the fringe and are fully compared.
    """
    sizes = sets.groupBy("component").agg(
        _n_blocks(settings, ~F.col("in_core")).alias("fringe_blocks"),
        _n_blocks(settings, F.lit(True)).alias("blocks"),
    )
    oversized = sizes.filter(_is_oversized_cluster(settings)).select(
        "component", "blocks"
    )
    if oversized.isEmpty():
        return sets
    joined = lookup_join(sets, oversized, ["component"])
    members = joined.filter("blocks IS NOT NULL")
    block = F.expr("deal * blocks + pmod(xxhash64(node, deal), blocks)")
    replicated = members.withColumn(
        "deal", F.explode(F.lit(list(range(RANDOM_BLOCKING_ROUNDS))))
    )
    links = _compare_block_pairs(
        replicated.withColumns({"block": block, "partner": block}), settings
    )
    classes = connected_components(links).withColumnRenamed("component", "class_id")
    largest_classes = (
        members.select("node", "component")
        .join(classes, "node")
        .groupBy("component", "class_id")
        .count()
        .groupBy("component")
        .agg(F.max_by("class_id", F.struct("count", "class_id")).alias("class_id"))
    )
    cores = lookup_join(
        classes, largest_classes.select("class_id"), ["class_id"], "left_semi"
    )
    in_core = F.expr("if(blocks IS NULL, in_core, class_id IS NOT NULL)")
    return materialize(
        lookup_join(joined, cores, ["node"])
        .withColumn("in_core", in_core)
        .drop("blocks", "class_id")
    )


def _compare_clusters(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return edges from each ``node`` to a connected ``other`` node, with partial ``n_links`` counts.

    Each cluster's fringe is assigned the first blocks and its core the rest. Every block pair that includes a
    fringe block is compared once, excluding sets that cannot have a link in that pair.
    """
    in_core = F.col("in_core")
    layouts = sets.groupBy("component").agg(
        _n_blocks(settings, ~in_core).alias("fringe_blocks"),
        _n_blocks(settings, in_core).alias("core_blocks"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(in_core, F.col("node"))).alias("other"),
    )
    large_layouts = Lookup(layouts.filter("fringe_blocks > 1 OR core_blocks > 0"))
    block_sql = "if(in_core, fringe_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), fringe_blocks))"
    n_partners_sql = "fringe_blocks + if(in_core, 0, core_blocks)"
    blocked_sets = (
        large_layouts.join(sets, ["component"])
        .fillna({"fringe_blocks": 1, "core_blocks": 0})
        .selectExpr("*", f"{block_sql} AS block", f"{n_partners_sql} AS n_partners")
    )
    candidates = (
        _with_candidate_blocks(
            blocked_sets.filter("fringe_blocks > 0"), large_layouts.rows, settings
        )
        .withColumn("partner", F.explode("partners"))
        .filter("partner < n_partners")
    )
    core_edges = blocked_sets.filter(in_core).selectExpr(
        "node", "other", "core_copies - copies"
    )
    return _compare_block_pairs(candidates, settings).union(core_edges)


def _with_candidate_blocks(
    blocked_sets: DataFrame, layouts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Add each set's candidate blocks as ``partners``. Pruning them affects only performance, not the result."""
    is_oversized = _is_oversized_cluster(settings)
    unfiltered = blocked_sets.filter(~is_oversized).withColumn(
        "partners", F.expr("sequence(0, n_partners - 1)")
    )
    if layouts.filter(is_oversized).isEmpty():
        return unfiltered
    oversized = blocked_sets.filter(is_oversized)
    return unfiltered.unionByName(
        oversized.join(find_candidate_blocks(oversized, settings.threshold), "node")
    )


def _compare_block_pairs(candidates: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compare each set with the sets in its ``partner`` block, which may be its own block."""
    return (
        candidates.withColumns(
            {
                "first": F.least("block", "partner"),
                "second": F.greatest("block", "partner"),
            }
        )
        .select("component", "first", "second", "block", "node", "copies", "shingles")
        .groupBy("component", "first", "second")
        .applyInArrow(
            lambda table: _compare_blocks(settings.threshold, table),
            "node long, other long, n_links long",
        )
    )


def _compare_blocks(threshold: float, block_pair: pa.Table) -> pa.Table:
    """Return the smallest connected node id and the link count for each node with links in this block pair."""
    block_pair = block_pair.sort_by("node")
    nodes, copies, blocks, first, second = (
        block_pair[name].to_numpy()
        for name in ("node", "copies", "block", "first", "second")
    )
    sets = block_pair["shingles"].combine_chunks()
    rows = np.flatnonzero(blocks == first)
    columns = np.flatnonzero(blocks == second)
    sizes = sets.value_lengths().to_numpy()
    n_shared = count_shared_shingles(
        sets.flatten().to_numpy(), lengths_to_offsets(sizes), rows, columns
    )
    is_linked = n_shared / (sizes[rows, None] + sizes[columns] - n_shared) >= threshold
    left, right = np.nonzero(
        np.triu(is_linked, 1) if first[0] == second[0] else is_linked
    )
    left = rows[left]
    right = columns[right]
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    component_ids = nodes[local_connected_components(len(nodes), left, right)]
    return pa.table({"node": nodes, "other": component_ids, "n_links": n_links}).filter(
        n_links > 0
    )
