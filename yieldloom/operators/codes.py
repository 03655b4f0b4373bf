"""Ordinal encoding for string columns of any cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.operators.joins import estimate_row_bytes, broadcast_or_salted_join
from yieldloom.operators.ordering import with_global_row_number
from yieldloom.operators.tally import MetricsObserver
from yieldloom.session import materialize

NULL_CODE = -1


def build_category_codes(
    df: DataFrame, columns: Sequence[str], per_grain: bool = False
) -> DataFrame:
    """Return one row per column and distinct value: ``column_name``, ``code``, ``category``, ``n_rows``.

    A value's code is its zero-based index in code point order; null maps to -1. The mapping stays distributed,
    whereas a ``StringIndexer`` would hold all values in one process.
    """
    grain_cols = ["grain"] if per_grain else []
    group_keys = [*grain_cols, "column_name"]
    counts_df = (
        df.groupBy(*grain_cols, *columns)
        .count()
        .unpivot([*grain_cols, "count"], list(columns), "column_name", "category")
        .groupBy(*group_keys, "category")
        .agg(F.sum("count").alias("n_rows"))
    )
    numbered_df = with_global_row_number(
        counts_df, [*group_keys, F.asc_nulls_last("category")]
    )
    offsets_df = numbered_df.groupBy(*group_keys).agg(
        F.min("position").alias("first_position")
    )
    code = F.when(F.isnull("category"), NULL_CODE).otherwise(
        F.col("position") - F.col("first_position")
    )
    return numbered_df.join(F.broadcast(offsets_df), group_keys).select(
        *group_keys, code.cast("int").alias("code"), "category", "n_rows"
    )


def code_column_name(name: str) -> str:
    """Return the name of the encoded column for ``name``."""
    return f"{name}_code"


def with_category_codes(
    df: DataFrame, columns: Sequence[str], per_grain: bool = False
) -> DataFrame:
    """Add ``<column>_code`` for each column. ``df`` is read twice, so pass a materialized DataFrame."""
    return apply_category_codes(
        df, build_category_codes(df, columns, per_grain), columns
    )


def apply_category_codes(
    df: DataFrame, codes_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_code`` using the output of ``build_category_codes``. Unseen values map to ``NULL_CODE``."""
    grain_cols = ["grain"] if "grain" in codes_df.columns else []
    observer = MetricsObserver(
        codes_df,
        **{
            name: F.sum(
                F.when(F.col("column_name") == name, estimate_row_bytes(codes_df))
            )
            for name in columns
        },
    )
    materialized_df = materialize(observer.rows)
    n_bytes = observer.result()
    for name in columns:
        lookup_df = materialized_df.filter(F.col("column_name") == name).selectExpr(
            *grain_cols, f"category AS `{name}`", f"code AS `{code_column_name(name)}`"
        )
        df = broadcast_or_salted_join(
            df, lookup_df, n_bytes[name] or 0, [*grain_cols, name]
        )
    return df.fillna(NULL_CODE, [code_column_name(name) for name in columns])
