"""Candidate pruning for large clusters: skip comparing a shingle set with blocks that cannot contain a match.

A large cluster can still have few similar pairs, e.g. when a text changes gradually across copies or texts mostly
consist of one shared passage. This is the prefix filter of Xiao et al. (2008), applied to blocks instead of pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.operators.joins import lookup_join
from yieldloom.session import materialize

# Tolerance on the bounds, so that rounding error never prunes a pair exactly at the threshold.
_EPSILON = 1e-9


def find_candidate_blocks(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each ``node`` that may have matches, with all blocks that could contain them in ``partners``.

    ``shingle_sets`` has the columns ``component``, ``node``, ``block``, ``n_shingles`` and ``shingles``. Each set's
    shingles are ranked by descending frequency in its cluster. The overlap of two sets cannot exceed the rank of
    their last shared shingle, so a match requires that shingle's relative rank to be at least ``threshold`` in
    both sets, and at least ``2 * threshold / (1 + threshold)`` in the smaller one.
    """
    join_keys = ["component", "shingle"]
    exploded = shingle_sets.select(
        "component",
        "node",
        "block",
        "n_shingles",
        F.explode("shingles").alias("shingle"),
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    in_index_prefix = F.col("reach") >= 2 * threshold / (1 + threshold)
    prefix_shingles = materialize(
        lookup_join(
            exploded,
            exploded.groupBy(*join_keys).count().filter("count > 1"),
            join_keys,
            "inner",
        )
        .withColumn("reach", frequency_rank / F.col("n_shingles") + _EPSILON)
        .filter(F.col("reach") >= threshold)
        .select(*join_keys, "node", "block", in_index_prefix.alias("is_far"))
    )
    inverted_index = prefix_shingles.groupBy(*join_keys).agg(
        F.collect_set("block").alias("blocks"),
        F.collect_set(F.when(F.col("is_far"), F.col("block"))).alias("far_blocks"),
    )
    return (
        lookup_join(
            prefix_shingles,
            inverted_index.filter("size(far_blocks) > 0"),
            join_keys,
            "inner",
        )
        .selectExpr("node", "explode(if(is_far, blocks, far_blocks)) AS partner")
        .groupBy("node")
        .agg(F.collect_set("partner").alias("partners"))
    )
