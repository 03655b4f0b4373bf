"""Repartitioning based on input file size, to use all cores and keep sorts from spilling to disk."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from yieldloom.session import get_shuffle_partitions

SMALL_TABLE_SETTING = "spark.yieldloom.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 16 * 1024 * 1024

# Once features are added, rows are about 30 times larger in memory than in Parquet.
TASK_BYTES_SETTING = "spark.yieldloom.fileBytesPerTask"
DEFAULT_TASK_BYTES = 6 * 1024 * 1024

# A task can process this many narrow rows for a single key within seconds.
MAX_ROWS_PER_KEY_SETTING = "spark.yieldloom.rowsPerKey"
DEFAULT_MAX_ROWS_PER_KEY = 2_000_000

# Skew detection samples about this many rows from a key at the limit above. Sampling affects only the plan.
SAMPLE_ROWS_PER_KEY = 200


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within ``spark.yieldloom.smallTableBytes``."""
    return int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= _get_small_table_threshold(df)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` if it is small; otherwise return it unchanged.

    A table that ``is_small`` is read by only one or two tasks, and none of its keys can be too large for a task.
    """
    return df.repartition(*keys) if is_small(df) else df


def repartition_if_not_skewed(
    raw_df: DataFrame, add_keys: Callable[[DataFrame], DataFrame], *keys: str
) -> DataFrame:
    """Return ``add_keys(raw_df)``, repartitioned by size if large and no key exceeds ``spark.yieldloom.rowsPerKey``.

    ``add_keys`` must be row-wise, so that keys can be counted by parsing only a sample of ``raw_df``.
    A negative small-table threshold disables repartitioning, so rows are not shuffled before partial aggregation.
    """
    keyed_df = add_keys(raw_df)
    if _get_small_table_threshold(raw_df) < 0 or is_small(keyed_df):
        return keyed_df
    max_rows_per_key = int(
        raw_df.sparkSession.conf.get(
            MAX_ROWS_PER_KEY_SETTING, str(DEFAULT_MAX_ROWS_PER_KEY)
        )
    )
    sample_fraction = SAMPLE_ROWS_PER_KEY / max(max_rows_per_key, SAMPLE_ROWS_PER_KEY)
    counts_df = add_keys(raw_df.sample(sample_fraction, seed=0)).groupBy(*keys).count()
    return (
        repartition_by_size(keyed_df, *keys)
        if counts_df.filter(
            counts_df["count"] > sample_fraction * max_rows_per_key
        ).isEmpty()
        else keyed_df
    )


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, with one partition per ``spark.yieldloom.fileBytesPerTask`` of input files.

    The session's shuffle partition count is the minimum.
    """
    n_partitions = _estimate_partition_count(df)
    if n_partitions > get_shuffle_partitions(df.sparkSession):
        return df.repartition(n_partitions, *keys)
    return df.repartition(*keys)


def fits_in_shuffle_partitions(df: DataFrame) -> bool:
    """Return whether ``df`` is file-backed, with at most ``spark.yieldloom.fileBytesPerTask`` per shuffle partition."""
    return 0 < _estimate_partition_count(df) <= get_shuffle_partitions(df.sparkSession)


def _estimate_partition_count(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    n_bytes = sum(int(str(scan.computeStats().sizeInBytes())) for scan in scans)
    return math.ceil(
        n_bytes
        / int(df.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    )


def _get_small_table_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES))
    )
