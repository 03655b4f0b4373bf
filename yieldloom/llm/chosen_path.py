"""Candidate generation for a Jaccard similarity join using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by the tokens of its MinHash signature. A bucket samples ``1 / threshold`` token positions
on average and partitions its sets by the token at each position, so a similar pair is expected to share at
least one child bucket. Buckets are split recursively until they are small enough for all-pairs comparison, or
so homogeneous that they stop shrinking. Independent runs are added until the target recall is guaranteed.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.components import local_connected_components
from yieldloom.llm.shingles import SIGNATURE_LENGTH, SIGNATURE_DTYPE
from yieldloom.llm.texts import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    unpack_binary,
)
from yieldloom.operators.joins import Lookup
from yieldloom.operators.tally import MetricsObserver
from yieldloom.session import store

# Number of bucket splits between shuffles, and the total split depth assumed when planning the initial runs.
SPLITS_PER_SHUFFLE = 3
PLANNED_DEPTH = 12

# Fraction of the false negative budget allocated to signature comparison.
SKETCH_FALSE_NEGATIVE_RATE = 0.01


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and partitioning settings for the join.

    ``recall`` is the minimum probability of finding a pair exactly at ``threshold`` in the deepest bucket;
    other pairs have higher recall. Buckets with at most ``bucket_sets`` sets are not split further. Exact
    comparison uses blocks capped at roughly ``block_sets`` sets and ``block_shingles`` shingles. In clusters with
    more than ``unfiltered_blocks`` blocks, it is cheaper to first prune the blocks each set is compared against.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    bucket_sets: int = 100
    block_sets: int = 500
    block_shingles: int = 500_000
    unfiltered_blocks: int = 16
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0.1 <= self.threshold <= 1
            and 0 < self.recall <= 0.9999
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "The threshold must be from 0.1 to 1, the recall 0.9999 at most, and shingles need words"
            )


def min_signature_matches(settings: JoinSettings) -> int:
    """Return the number of matching signature tokens a pair needs to qualify for exact comparison."""
    return int(
        (
            _match_count_distribution(settings).cumsum()
            <= SKETCH_FALSE_NEGATIVE_RATE * (1 - settings.recall)
        ).sum()
    )


def miss_probability(settings: JoinSettings, depths: Sequence[int]) -> float:
    """Return the probability that runs of the given depths all miss a pair at the threshold.

    The buckets containing both sets form a branching process, and a run misses the pair if it goes extinct.
    """
    match_counts = np.arange(SIGNATURE_LENGTH + 1)
    min_children, extra_child_prob = divmod(1 / settings.threshold, 1)
    extinction_probs = [np.zeros(len(match_counts))]
    for _ in range(max(depths, default=0)):
        child_miss_prob = 1 - match_counts / SIGNATURE_LENGTH * (
            1 - extinction_probs[-1]
        )
        extinction_probs.append(
            child_miss_prob**min_children
            * (1 - extra_child_prob + extra_child_prob * child_miss_prob)
        )
    miss_probs = np.where(
        match_counts < min_signature_matches(settings),
        1,
        math.prod(extinction_probs[depth] for depth in depths),
    )
    return float(_match_count_distribution(settings) @ miss_probs)


def find_candidate_edges(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return (``node``, ``other``) edges that connect potentially similar sets, directly or transitively.

    ``sets`` is a stored table with ``node`` and ``signature`` columns. Each bucket emits at most one edge per set.
    """
    edge_dfs, depths = [], []
    while miss_probability(settings, depths) > 1 - settings.recall:
        expected_depth = max([PLANNED_DEPTH, *depths])
        n_runs = next(
            n
            for n in count(1)
            if miss_probability(settings, depths + [expected_depth] * n)
            <= 1 - settings.recall
        )
        new_edge_dfs, new_depths = _explore(
            sets, range(len(depths), len(depths) + n_runs), settings
        )
        edge_dfs, depths = edge_dfs + new_edge_dfs, depths + new_depths
    return reduce(DataFrame.union, edge_dfs)


def _match_count_distribution(settings: JoinSettings) -> np.ndarray:
    """Return the binomial distribution of the number of matching signature tokens for a pair at the threshold."""
    n, p = SIGNATURE_LENGTH, settings.threshold
    return np.array(
        [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
    )


def _explore(
    sets: DataFrame, runs: range, settings: JoinSettings
) -> tuple[list[DataFrame], list[int]]:
    """Execute the given runs together to completion. Return the edge DataFrames and each run's final depth."""
    signatures = sets.select("node", "signature")
    n_sets = sets.count()
    root_buckets = (
        _pending_bucket(
            F.lit(run), F.xxhash64(F.lit(run), F.lit(settings.seed)), F.lit(n_sets)
        )
        for run in runs
    )
    active_sets = signatures.withColumn("branches", F.array(*root_buckets))
    is_small = F.col("size") <= settings.bucket_sets
    is_homogeneous = (
        F.col("size") >= F.col("parent_size") * settings.threshold**SPLITS_PER_SHUFFLE
    )
    bucket_action = (
        F.when(is_small, "compare").when(is_homogeneous, "accept").otherwise("split")
    )
    assignment_dfs = []
    depths = dict.fromkeys(runs, SPLITS_PER_SHUFFLE)
    while True:
        frontier = active_sets.select("node", "signature", F.inline("branches"))
        for _ in range(SPLITS_PER_SHUFFLE):
            frontier = _split(frontier, settings.threshold)
        bucket_stats = (
            frontier.groupBy("path")
            .agg(
                F.count("*").alias("size"),
                F.min("node").alias("other"),
                *(F.max(name).alias(name) for name in ("run", "parent_size")),
            )
            .filter("size > 1")
            .select("path", "run", "size", "other", bucket_action.alias("fate"))
        )
        observer = MetricsObserver(
            bucket_stats,
            going_on=F.collect_set(F.when(F.col("fate") == "split", F.col("run"))),
        )
        assignments = store(
            Lookup(observer.rows).join(
                frontier.select("path", "node"), ["path"], "inner"
            ),
            "buckets",
        )
        assignment_dfs.append(assignments)
        active_runs = observer.result()["going_on"]
        if not active_runs:
            break
        for run in active_runs:
            depths[run] += SPLITS_PER_SHUFFLE
        branches = F.collect_list(
            _pending_bucket(F.col("run"), F.col("path"), F.col("size"))
        ).alias("branches")
        active_sets = signatures.join(
            assignments.filter("fate = 'split'").groupBy("node").agg(branches), "node"
        )

    assignments = reduce(DataFrame.union, assignment_dfs)
    accepted_edges = assignments.filter("fate = 'accept'").select("node", "other")
    return [
        accepted_edges,
        _compare_buckets(assignments.filter("fate = 'compare'"), signatures, settings),
    ], list(depths.values())


def _pending_bucket(run: Column, path: Column, size: Column) -> Column:
    """Build a struct recording a set's membership in a bucket that still needs splitting."""
    return F.struct(
        run.alias("run"), path.alias("path"), size.cast("long").alias("parent_size")
    )


def _split(frontier: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to its child buckets. The sampled token positions depend only on the bucket's path."""
    uniform_sample = F.pmod(F.xxhash64("path"), F.lit(1 << 20)) / (1 << 20)
    child_index = F.explode(
        F.sequence(F.lit(1), F.floor(1 / threshold + uniform_sample).cast("int"))
    )
    position = F.pmod(F.xxhash64("path", "child"), F.lit(SIGNATURE_LENGTH)).cast("int")
    token = F.substring(
        "signature",
        position * SIGNATURE_DTYPE.itemsize + 1,
        F.lit(SIGNATURE_DTYPE.itemsize),
    )
    return (
        frontier.withColumn("child", child_index)
        .withColumn("path", F.xxhash64("path", "child", token))
        .drop("child")
    )


def _compare_buckets(
    assignments: DataFrame, signatures: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compare signatures within small buckets, after deduplicating buckets with identical members."""
    buckets = assignments.groupBy("path").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    return (
        buckets.groupBy("nodes")
        .agg(F.min("path").alias("path"))
        .select("path", F.explode("nodes").alias("node"))
        .join(signatures, "node")
        .groupBy("path")
        .agg(F.sort_array(F.collect_list(F.struct("node", "signature"))).alias("sets"))
        .mapInArrow(
            partial(_spanning_edges, min_signature_matches(settings)),
            "node long, other long",
        )
    )


def _spanning_edges(
    min_matches: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each set to the first set of its component in the bucket's signature match graph."""
    for batch in batches:
        nodes, signatures = batch["sets"].flatten().flatten()
        nodes = nodes.to_numpy()
        tokens = (
            unpack_binary(signatures)[0]
            .view(SIGNATURE_DTYPE)
            .reshape(-1, SIGNATURE_LENGTH)
        )
        offsets = lengths_to_offsets(batch["sets"].value_lengths().to_numpy())
        remaining_in_bucket = (
            offsets[1:][offsets_to_parent_indices(offsets)] - np.arange(len(nodes)) - 1
        )
        pairs = [np.zeros((2, 0), np.int64)]
        for distance in range(1, remaining_in_bucket.max(initial=0) + 1):
            left = np.flatnonzero(remaining_in_bucket >= distance)
            left = left[
                (tokens[left] == tokens[left + distance]).sum(axis=1, dtype=np.uint8)
                >= min_matches
            ]
            pairs.append(np.stack([left, left + distance]))
        roots = nodes[local_connected_components(len(nodes), *np.hstack(pairs))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
        )
