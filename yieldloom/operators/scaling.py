"""Min-max scaling of feature columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.operators.columns import union_all
from yieldloom.operators.statistics import RELATIVE_TOLERANCE
from yieldloom.session import store


def minmax_scale(
    df: DataFrame, columns: Sequence[str], fit_where: Column | None = None
) -> DataFrame:
    """Fill nulls with 0, then scale each column to ``(x - min) / (max - min)``.

    The min and max are fitted on rows matching ``fit_where`` (all rows by default); other rows may
    fall outside [0, 1]. A constant column scales to 0, and the result is null if there are no rows to fit on.
    ``df`` is read twice, once eagerly to compute the bounds, so pass a materialized DataFrame.
    """
    fit_df = df if fit_where is None else df.filter(fit_where)
    bounds = fit_df.agg(_min_max_agg(map(_fill_null_sql, columns))).first()[0]
    return _with_scaled_columns(df, columns, bounds)


def store_and_scale(
    df: DataFrame, columns: Sequence[str], purpose: str, fit_where: str = "true"
) -> DataFrame:
    """Store ``df``, then scale each grain separately as in ``minmax_scale``. ``fit_where`` is a SQL predicate.

    The stored table is partitioned by grain, so each grain is read separately and scaled using literal bounds.
    """
    stored_df = store(df, purpose, "grain")
    bounds_agg = _min_max_agg(
        f"if({fit_where}, {_fill_null_sql(name)}, NULL)" for name in columns
    )
    grain_bounds = sorted(stored_df.groupBy("grain").agg(bounds_agg).collect())
    scaled_dfs = [
        _with_scaled_columns(stored_df.filter(F.col("grain") == grain), columns, bounds)
        for grain, bounds in grain_bounds
    ]
    return (
        union_all(scaled_dfs)
        if scaled_dfs
        else _with_scaled_columns(stored_df, columns, [None] * 2 * len(columns))
    )


def group_min_max(columns: Sequence[str]) -> Column:
    """Build the per-group min/max aggregate, aliased ``extremes``, that ``minmax_scale_vectors`` requires."""
    return _min_max_agg(map(_fill_null_sql, columns)).alias("extremes")


def minmax_scale_vectors(groups_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale ``vectors`` of ``columns`` as in ``minmax_scale``. Pass materialized groups with their ``group_min_max``."""
    global_bounds_aggs = (
        F.expr(f"{'max' if i % 2 else 'min'}(extremes[{i}])")
        for i in range(2 * len(columns))
    )
    bounds = groups_df.agg(F.array(*global_bounds_aggs)).first()[0]
    scaled_exprs = (
        _minmax_scale_sql(f"coalesce(vector[{i}], 0D)", low, high)
        for i, (low, high) in enumerate(zip(bounds[::2], bounds[1::2]))
    )
    scaled_vectors = F.expr(
        f"transform(vectors, vector -> array({', '.join(scaled_exprs)}))"
    )
    return groups_df.withColumn("vectors", scaled_vectors).drop("extremes")


def _min_max_agg(exprs: Iterable[str]) -> Column:
    """Aggregate SQL expressions into a flat array of ``[min_0, max_0, min_1, max_1, ...]``."""
    return F.expr(f"array({', '.join(f'min({expr}), max({expr})' for expr in exprs)})")


def _with_scaled_columns(
    df: DataFrame, columns: Sequence[str], bounds: list
) -> DataFrame:
    column_bounds = zip(columns, bounds[::2], bounds[1::2])
    return df.withColumns(
        {
            name: F.expr(_minmax_scale_sql(_fill_null_sql(name), low, high))
            for name, low, high in column_bounds
        }
    )


def _fill_null_sql(name: str) -> str:
    return f"coalesce(CAST(`{name}` AS DOUBLE), 0D)"


def _minmax_scale_sql(expr: str, low: float | None, high: float | None) -> str:
    if low is None:
        return "double(NULL)"
    if high - low <= RELATIVE_TOLERANCE * max(abs(low), abs(high)):
        return "0D"
    return f"({expr} - double('{low!r}')) / double('{high - low!r}')"
