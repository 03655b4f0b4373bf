"""Correlations and regression metrics, computed with partial aggregation before the shuffle."""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.functions.numbers import clip, squared

# Means of equal values can differ by this relative rounding error; such a column still counts as constant.
RELATIVE_TOLERANCE = 1e-13

_MOMENTS = (
    "products",
    *(f"{side}_{name}" for side in "xy" for name in ("mean", "squares", "low", "high")),
)


def value_range(name: str) -> Column:
    """Build an aggregate for the column's range (max - min)."""
    return F.max(name) - F.min(name)


def is_non_constant(name: str) -> Column:
    """Build an aggregate that checks whether the column varies by more than ``RELATIVE_TOLERANCE``."""
    return _exceeds_tolerance(F.min(name), F.max(name))


def _exceeds_tolerance(low: Column, high: Column) -> Column:
    return high - low > RELATIVE_TOLERANCE * F.greatest(F.abs(low), F.abs(high))


def pearson(x: str, y: str) -> Column:
    """Build an aggregate for the Pearson correlation of two non-null columns; null if either is constant.

    Spark's built-in ``corr`` fails on a constant column in ANSI mode.
    """
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(is_non_constant(x) & is_non_constant(y), clip(correlation, -1, 1))


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], grains: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ordered pair of columns: ``feature_x``, ``feature_y``, ``n_pairs``, ``pearson``.

    Each pair uses all rows where both values are non-null. A single pass computes per-batch moments for each
    upper-triangle cell. Spark then re-centres them on the cell's global means and sums them.
    With ``grains``, the same pass produces a matrix for each listed ``grain`` value, including those with no rows.
    """
    n_cols = len(columns)
    cell_window = Window.partitionBy("cell")
    mean_offsets = {
        f"d{side}": F.col(f"{side}_mean")
        - F.sum(F.expr(f"n * {side}_mean")).over(cell_window)
        / F.sum("n").over(cell_window)
        for side in "xy"
    }
    x_norm, y_norm = (
        F.expr(f"sqrt(sum({side}_squares + n * d{side} * d{side}))") for side in "xy"
    )
    x_varies, y_varies = (
        _exceeds_tolerance(F.min(f"{side}_low"), F.max(f"{side}_high")) for side in "xy"
    )
    correlation = clip(
        F.try_divide(F.expr("sum(products + n * dx * dy)"), x_norm * y_norm), -1, 1
    )
    correlations_df = (
        _compute_batch_moments(df, columns, grains)
        .withColumns(mean_offsets)
        .groupBy("cell")
        .agg(
            F.sum("n").alias("n_pairs"),
            F.when(x_varies & y_varies, correlation).alias("pearson"),
        )
    )
    grid_df = (
        df.sparkSession.range(max(len(grains), 1) * n_cols**2, numPartitions=1)
        .selectExpr(
            f"int(id DIV {n_cols**2}) AS matrix",
            f"int(id DIV {n_cols} % {n_cols}) AS x",
            f"int(id % {n_cols}) AS y",
        )
        .withColumn(
            "cell",
            (F.col("matrix") * n_cols + F.least("x", "y")) * n_cols
            + F.greatest("x", "y"),
        )
    )
    names = F.lit(list(columns))
    return grid_df.join(F.broadcast(correlations_df), "cell", "left").select(
        *([F.get(F.lit(list(grains)), "matrix").alias("grain")] if grains else []),
        F.get(names, "x").alias("feature_x"),
        F.get(names, "y").alias("feature_y"),
        F.expr("coalesce(n_pairs, 0) AS n_pairs"),
        F.expr("IF(x = y AND pearson IS NOT NULL, 1D, pearson) AS pearson"),
    )


def _compute_batch_moments(
    df: DataFrame, columns: Sequence[str], grains: Sequence[str]
) -> DataFrame:
    """Compute the non-null pair count ``n`` and ``_MOMENTS`` about the batch means, per batch and ``cell``."""
    n_cols = len(columns)

    def iter_cell_moments(matrix_idx: int, batch: pa.RecordBatch) -> Iterator[dict]:
        values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        valid_masks = [
            column.is_valid().to_numpy(zero_copy_only=False) for column in batch.columns
        ]

        @cache
        def compute_column_stats(col_idx: int, mask_bytes: bytes) -> tuple:
            valid_values = values[col_idx][np.frombuffer(mask_bytes, bool)]
            deviations = valid_values - (mean := valid_values.mean())
            return (
                deviations,
                mean,
                np.einsum("i,i", deviations, deviations),
                valid_values.min(),
                valid_values.max(),
            )

        for x, y in combinations_with_replacement(range(n_cols), 2):
            if (pair_mask := valid_masks[x] & valid_masks[y]).any():
                (dx, *x_stats), (dy, *y_stats) = compute_column_stats(
                    x, mask_key := pair_mask.tobytes()
                ), compute_column_stats(y, mask_key)
                moments = zip(_MOMENTS, (np.einsum("i,i", dx, dy), *x_stats, *y_stats))
                yield {
                    "cell": (matrix_idx * n_cols + x) * n_cols + y,
                    "n": len(dx),
                    **dict(moments),
                }

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix_indices = batch["matrix"].to_numpy()
            for matrix_idx in np.unique(matrix_indices[matrix_indices >= 0]).tolist():
                if rows := list(
                    iter_cell_moments(
                        matrix_idx, batch.filter(matrix_indices == matrix_idx)
                    )
                ):
                    yield pa.RecordBatch.from_pylist(rows)

    grain_idx = (
        F.coalesce(F.array_position(F.lit(list(grains)), F.col("grain")), F.lit(0)) - 1
        if grains
        else F.lit(0)
    )
    double_cols = (
        F.expr(f"double(`{name}`) AS _{i}") for i, name in enumerate(columns)
    )
    numeric_df = df.select(*double_cols, grain_idx.alias("matrix"))
    return numeric_df.mapInArrow(
        reduce_batches,
        f"cell bigint, n bigint, {', '.join(f'{name} double' for name in _MOMENTS)}",
    )


def compute_regression_metrics(
    df: DataFrame, actual: str, predicted: str, group_by: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows``, ``r2`` and ``rmse`` per group; ``r2`` is null if the actual values are constant."""
    mean_squared_error = F.avg(squared(F.col(predicted) - F.col(actual)))
    return df.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"),
        F.when(
            is_non_constant(actual),
            1 - F.try_divide(mean_squared_error, F.var_pop(actual)),
        ).alias("r2"),
        F.sqrt(mean_squared_error).alias("rmse"),
    )
