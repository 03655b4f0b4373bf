"""Operators that validate, select and profile columns."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from yieldloom.functions.numbers import finite_or_null


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    present: Sequence[str], required: Iterable[str], table_name: str
) -> None:
    """Raise ``MissingColumnsError`` if any required columns are missing, listing all of them."""
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )


def get_present_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns in ``names`` that exist in ``df``, in the order given."""
    available = set(df.columns)
    return [name for name in names if name in available]


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def pack_columns(names: Iterable[str]) -> Column:
    """Pack columns into a struct, escaping special characters in their names."""
    return F.struct(*(f"`{name.replace('`', '``')}`" for name in names))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def _null_if_non_finite(field: StructField) -> Column:
    is_float = isinstance(field.dataType, DoubleType | FloatType)
    return finite_or_null(field.name) if is_float else F.expr(f"`{field.name}`")


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile all columns in one pass, one row each: ``column_name``, ``column_no``, ``n_rows``, ``n_values``.

    ``n_values`` excludes null, NaN and infinite values, but includes empty strings.
    """
    counts = F.array(*(F.count(_null_if_non_finite(field)) for field in df.schema))
    return (
        df.agg(F.count("*").alias("n_rows"), counts.alias("counts"))
        .select("n_rows", F.posexplode("counts").alias("place", "n_values"))
        .select(
            F.get(F.lit(df.columns), "place").alias("column_name"),
            (F.col("place") + 1).alias("column_no"),
            "n_rows",
            "n_values",
        )
    )


def find_empty_columns(df: DataFrame) -> list[str]:
    """Return the columns that contain only null or non-finite values.

    Columns populated in the first row cannot be empty, so only the rest need a full scan.
    """
    not_null_flags = df.select(
        *(_null_if_non_finite(field).isNotNull() for field in df.schema)
    ).first()
    if not_null_flags is None:
        return df.columns
    candidate_cols = [
        f"`{name}`"
        for name, has_value in zip(df.columns, not_null_flags)
        if not has_value
    ]
    if not candidate_cols:
        return []
    empty_cols_df = profile_columns(df.select(*candidate_cols)).filter("n_values = 0")
    return [row.column_name for row in empty_cols_df.collect()]
