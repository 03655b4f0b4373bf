"""Global row numbers, fold assignment and deterministic sampling without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.functions import ColumnOrName, as_column
from yieldloom.session import materialize


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "position"
) -> DataFrame:
    """Add a one-based global row number ordered by ``order_by``, which should have no ties.

    Rows are range-partitioned and numbered within each partition. The result is materialized because range
    boundaries are sampled and could change on recomputation. Per-partition row counts then give the offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_position = 1
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = next_position - first_id
        next_position += n_rows
    position = F.expr(
        f"_id + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return sorted_df.withColumn(output_col, position).drop("_range", "_id")


def assign_contiguous_fold(
    row_number: ColumnOrName, n_rows: Column, n_folds: int
) -> Column:
    """Map a one-based row number to a zero-based fold index, splitting ``n_rows`` rows into contiguous folds.

    If the rows do not divide evenly, the first folds each get one extra row.
    """
    row_idx = as_column(row_number) - 1
    fold_size = F.floor(n_rows / n_folds)
    n_larger_folds = n_rows % n_folds
    in_larger_fold = row_idx < n_larger_folds * (fold_size + 1)
    fold = F.when(in_larger_fold, row_idx / (fold_size + 1)).otherwise(
        F.try_divide(row_idx - n_larger_folds, fold_size)
    )
    return F.floor(fold).cast("int")


def seeded_random_order(keys: Sequence[str], seed: int) -> list[ColumnOrName]:
    """Return sort keys for a pseudorandom order that depends only on ``keys`` and ``seed``, not on data layout."""
    return [F.xxhash64(F.lit(seed), *keys), *keys]


def deterministic_sample(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    return df.orderBy(*seeded_random_order(keys, seed)).limit(size)


def rank_within_group(
    partition_by: Sequence[str], score: ColumnOrName, tiebreaker: str
) -> Column:
    """Return a one-based rank by descending score. Intended for report tables with one row per feature or column."""
    return F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(as_column(score).desc(), tiebreaker)
    )
