"""Rolling sums over row-based window frames, and previous-period aggregates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.operators.ordering import with_global_row_number

BLOCK_ROWS = 4096


@dataclass(frozen=True)
class RollingSumSpec:
    """Sum of ``column`` over the last ``rows`` rows, output as ``name``; null below ``min_values`` non-null values."""

    name: str
    column: str
    rows: int
    min_values: int = 1


def rolling_sums(
    df: DataFrame,
    specs: Sequence[RollingSumSpec],
    partition_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add rolling sums within groups of bounded size, such as those with one row per calendar day.

    Spark recomputes a sliding frame for every row. A frame whose length is a multiple of the shortest
    is therefore built from lagged partial sums, which is cheaper and, unlike subtracting
    cumulative sums, loses no precision. All frames share one shuffle and one sort.
    """
    window = f"PARTITION BY {_column_list_sql(partition_by)} ORDER BY {_column_list_sql(order_by)}"
    min_frame_rows = min(spec.rows for spec in specs)
    temp_exprs, sum_exprs = {}, {}
    for spec in specs:
        step = min_frame_rows if spec.rows % min_frame_rows == 0 else spec.rows
        partial_sum_col = f"_{spec.column}_{step}"
        temp_exprs[partial_sum_col] = (
            f"sum(`{spec.column}`) OVER ({window} ROWS {step - 1} PRECEDING)"
        )
        lagged_sums = (
            f"lag(`{partial_sum_col}`, {offset}) OVER ({window})"
            for offset in range(step, spec.rows, step)
        )
        partial_sums = [f"`{partial_sum_col}`", *lagged_sums]
        has_min_values = f"coalesce({', '.join(partial_sums)}) IS NOT NULL"
        if spec.min_values > 1:
            count_col = f"_{spec.column}_seen"
            temp_exprs[count_col] = (
                f"count(`{spec.column}`) OVER ({window} ROWS UNBOUNDED PRECEDING)"
            )
            has_min_values = f"`{count_col}` - lag(`{count_col}`, {spec.rows}, 0) OVER ({window}) >= {spec.min_values}"
        total = " + ".join(f"coalesce({expr}, 0)" for expr in partial_sums)
        data_type = df.schema[spec.column].dataType.simpleString()
        sum_exprs[spec.name] = (
            f"CAST(IF({has_min_values}, {total}, NULL) AS {data_type})"
        )
    return (
        df.withColumns(_parse_expressions(temp_exprs))
        .withColumns(_parse_expressions(sum_exprs))
        .drop(*temp_exprs)
    )


def blockwise_rolling_sums(
    df: DataFrame,
    specs: Sequence[RollingSumSpec],
    partition_by: Sequence[str],
    order_by: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add rolling sums within groups of any size, or over the whole table if there are no groups.

    The ordered rows are split into fixed-size blocks. Each block's trailing rows are replicated into the next
    block to cover its lookback, so every block can be summed in an independent task.
    """
    lookback = max(spec.rows for spec in specs) - 1
    block_rows = max(block_rows, lookback)
    primary_block = f"_position DIV {block_rows}"
    overlap_block = f"(_position + {lookback}) DIV {block_rows}"
    numbered_df = with_global_row_number(df, [*partition_by, *order_by], "_position")
    blocks_df = numbered_df.withColumn(
        "_block", F.expr(f"explode(sequence({primary_block}, {overlap_block}))")
    )
    summed_df = rolling_sums(blocks_df, specs, ["_block", *partition_by], ["_position"])
    return summed_df.filter(f"_block = {primary_block}").drop("_position", "_block")


def with_previous_period(
    df: DataFrame,
    aggregates: Mapping[str, Column],
    partition_by: Sequence[str],
    period_col: str,
) -> DataFrame:
    """Add the aggregates of the group's most recent earlier period to each row, skipping gaps.

    ``period_col`` must be an integer column. Using two windows instead of an aggregation and a self-join
    reads the input once and shares the shuffle with other windows over the same groups.
    """
    period_window = Window.partitionBy(*partition_by, period_col)
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(period_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    current_period_df = df.withColumns(
        {name: aggregate.over(period_window) for name, aggregate in aggregates.items()}
    )
    return current_period_df.withColumns(
        {name: F.last(name).over(preceding_window) for name in aggregates}
    )


def _column_list_sql(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def _parse_expressions(expressions: Mapping[str, str]) -> dict[str, Column]:
    return {name: F.expr(expr) for name, expr in expressions.items()}
