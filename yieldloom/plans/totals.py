"""Partial aggregates (sums and counts) of readings that can be merged across batches to compute means.

Every column other than the measures, ``soil`` and ``reading_id`` is a grouping key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.operators.columns import get_present_columns
from yieldloom.plans.master import ROLLUP_MEASURES


def from_readings(readings: DataFrame) -> DataFrame:
    """Convert each reading to a partial aggregate by adding an ``n_<measure>`` count for every measure."""
    counts = {
        f"n_{name}": F.isnotnull(name).cast("bigint")
        for name in get_present_columns(readings, ROLLUP_MEASURES)
    }
    soil_reading_id = (
        {"reading_id": F.when(F.isnotnull("soil"), F.col("reading_id"))}
        if "soil" in readings.columns
        else {}
    )
    return readings.withColumns(counts | soil_reading_id)


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates by key. If ``soil`` is present, keep its first non-null value and that reading's ID."""
    sum_columns = [
        column
        for name in get_present_columns(totals, ROLLUP_MEASURES)
        for column in (name, f"n_{name}")
    ]
    soil_aggs = [
        F.expr("min_by(soil, reading_id) AS soil"),
        F.expr("min(reading_id) AS reading_id"),
    ]
    return totals.groupBy(*totals.drop(*sum_columns, "soil", "reading_id").columns).agg(
        *(soil_aggs if "soil" in totals.columns else ()),
        *(F.expr(f"sum({column}) AS {column}") for column in sum_columns),
    )


def compute_means(totals: DataFrame) -> DataFrame:
    """Replace each measure's sum with its mean."""
    return totals.withColumns(
        {
            name: F.try_divide(name, f"n_{name}")
            for name in get_present_columns(totals, ROLLUP_MEASURES)
        }
    )
