"""Operators that convert each group's ordered rows into a fixed-length sequence or summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_first_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the first row of each group, preserving nulls."""
    first_row = F.min_by(F.struct(*columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")


def with_steps(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``step``, the one-based row number within the group, and ``n_rows``, the group size.

    The aggregates below expect these rows, truncated to the sequence length.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "step": F.row_number().over(ordered_window),
            "n_rows": F.count("*").over(unbounded_window).cast("int"),
        }
    )


def collect_step_vectors(columns: Sequence[str], n_steps: Column) -> Column:
    """Aggregate a group into an ordered array with one vector per step, up to ``n_steps``."""
    step_vector = F.when(
        F.col("step") <= n_steps, F.struct("step", F.array(*columns).alias("vector"))
    )
    return F.sort_array(F.collect_list(step_vector))["vector"]


def pad_with_zeros(vectors: Column, width: int, n_missing: Column) -> Column:
    """Append ``n_missing`` zero vectors to ``vectors``."""
    return F.concat(
        vectors, F.array_repeat(F.array_repeat(F.lit(0.0), width), n_missing)
    )


def collect_padded_vectors(columns: Sequence[str], n_steps: Column) -> Column:
    """Aggregate a group into one vector per step, zero-padded to length ``n_steps``."""
    return pad_with_zeros(
        collect_step_vectors(columns, n_steps), len(columns), n_steps - F.max("step")
    )


def first_step_aggs(columns: Sequence[str]) -> list[Column]:
    """Build aggregates that select each column's value at the first step, preserving nulls."""
    return [F.min_by(name, "step").alias(name) for name in columns]


def summary_column_names(columns: Sequence[str]) -> list[str]:
    """Return the output column names of ``padded_summary_aggs``."""
    return [f"{name}_{statistic}" for statistic in ("mean", "max") for name in columns]


def padded_summary_aggs(columns: Sequence[str], length_col: str) -> list[Column]:
    """Build mean and max aggregates for non-negative columns.

    ``length_col`` is the grouping column that holds the padded length; padding counts as zeros in the mean.
    """
    means = [
        f"least(sum(`{name}`) / `{length_col}`, max(`{name}`))" for name in columns
    ]
    maxima = [f"max(`{name}`)" for name in columns]
    return [
        F.expr(f"{expr} AS `{name}`")
        for expr, name in zip(means + maxima, summary_column_names(columns))
    ]
