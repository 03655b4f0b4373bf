"""Parse the full-year climate export and compute annual and daily soil water balances."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.functions import as_non_nullable
from yieldloom.functions.numbers import clip, null_to_zero, to_number
from yieldloom.functions.seasons import parse_iso_date
from yieldloom.functions.text import normalize_join_key
from yieldloom.plans.master import SEASON_KEY

# Root-zone water capacity in mm, and the ratio of crop to reference evapotranspiration.
SOIL_CAPACITY = 65.0
CROP_COEFFICIENT = 0.8
YEARLY_CAPACITY = 12 * SOIL_CAPACITY

RESERVE_FEATURES = ("prev_reserve", "prev_year_rain")

# Matches three or four fields; the first must be 10 characters (ISO date length) and the second non-blank.
_RECORD_PATTERN = r"(?U)\A[^;]{10};\s*+[^;]++;[^;]*+(?:;[^;]*+)?\z"


def parse_year_lines(lines: DataFrame) -> DataFrame:
    """Parse ``date;municipality;rain[;eto]`` lines with decimal commas into typed rows, dropping malformed lines."""
    date_text = F.substring("line_text", 1, 10)
    municipality, rain, eto = (
        F.get(F.split("line_text", ";"), index) for index in (1, 2, 3)
    )
    return lines.filter(
        F.col("line_text").rlike(_RECORD_PATTERN)
        & parse_iso_date(date_text).isNotNull()
    ).select(
        "line_id",
        date_text.try_cast("date").alias("obs_date"),
        as_non_nullable(normalize_join_key(municipality), "''").alias(
            "municipality_key"
        ),
        to_number(rain).alias("rain"),
        to_number(eto).alias("eto"),
    )


def compute_annual_balance(year_rows: DataFrame) -> DataFrame:
    """Compute rainfall minus crop evapotranspiration per municipality and calendar year, with prior-year values."""
    municipality_window = Window.partitionBy("municipality_key").orderBy("obs_year")
    return (
        year_rows.groupBy("municipality_key", F.year("obs_date").alias("obs_year"))
        .agg(
            F.count("*").alias("n_lines"),
            null_to_zero(F.sum("rain")).alias("rain_total"),
            (CROP_COEFFICIENT * null_to_zero(F.sum("eto"))).alias("crop_et_total"),
        )
        .withColumn("surplus", F.expr("rain_total - crop_et_total"))
        .withColumn("reserve", clip("surplus", 0, YEARLY_CAPACITY))
        .withColumns(
            {
                "prev_reserve": F.lag("reserve").over(municipality_window),
                "prev_year_rain": F.lag("rain_total").over(municipality_window),
            }
        )
    )


def with_water_reserve(
    daily: DataFrame, balance: DataFrame | None, municipalities: DataFrame
) -> DataFrame:
    """Add the reserve and rainfall for the year before each row's season starts; null if ``balance`` is None.

    Municipality matching is case-insensitive. The balance is first mapped to the study's municipality
    names so that the join keys match the daily master's existing partitioning.
    """
    if balance is None:
        return daily.withColumns(
            {name: F.lit(None).cast("double") for name in RESERVE_FEATURES}
        )
    name_lookup = municipalities.distinct().withColumn(
        "municipality_key", F.lower("municipality")
    )
    season_reserves = balance.join(name_lookup, "municipality_key").selectExpr(
        "municipality", "obs_year AS season_start", *RESERVE_FEATURES
    )
    return daily.join(season_reserves.hint("merge"), list(SEASON_KEY), "left")


def compute_daily_soil_water(year_rows: DataFrame) -> DataFrame:
    """Compute each municipality's daily running water reserve, clamped between 0 and ``SOIL_CAPACITY``.

    Each day depends on the previous one, but years can be summarized independently. A year's closing
    reserve is its opening reserve plus its net inflow, clamped between the closing reserves for an
    empty and a full start. Folding over these three values per year gives every year's opening
    reserve, so no array holds more than one year of daily values.
    """
    net = null_to_zero("rain") - CROP_COEFFICIENT * null_to_zero("eto")
    years = (
        year_rows.groupBy("municipality_key", "obs_date")
        .agg(F.sum(net).alias("net"))
        .repartition("municipality_key")
        .groupBy("municipality_key", F.year("obs_date").alias("obs_year"))
        .agg(F.sort_array(F.collect_list(F.struct("obs_date", "net"))).alias("days"))
    )
    year_summary = F.struct(
        F.aggregate(
            "days.net", F.lit(0.0), lambda total, daily_net: total + daily_net
        ).alias("net"),
        F.aggregate("days.net", F.lit(0.0), _update_reserve).alias("lowest"),
        F.aggregate("days.net", F.lit(SOIL_CAPACITY), _update_reserve).alias("highest"),
    )
    prior_years_window = (
        Window.partitionBy("municipality_key")
        .orderBy("obs_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    year_opening_reserve = F.aggregate(
        F.collect_list(year_summary).over(prior_years_window),
        F.lit(0.0),
        lambda reserve, year: F.least(
            F.greatest(reserve + year["net"], year["lowest"]), year["highest"]
        ),
    )
    daily_opening_reserves = F.aggregate(
        "days.net",
        F.array("opening"),
        lambda reserves, daily_net: F.concat(
            reserves, F.array(_update_reserve(F.element_at(reserves, -1), daily_net))
        ),
    )
    days = (
        years.withColumn("opening", year_opening_reserve)
        .withColumn("morning", F.slice(daily_opening_reserves, 1, F.size("days")))
        .select("municipality_key", F.inline(F.arrays_zip("days", "morning")))
        .select("municipality_key", "days.*", F.expr("morning + days.net AS water"))
    )
    return days.select(
        "municipality_key",
        "obs_date",
        "net",
        clip("water", 0, SOIL_CAPACITY).alias("reserve"),
        clip(F.col("water") - SOIL_CAPACITY, 0).alias("overflow"),
        clip(0 - F.col("water"), 0).alias("deficit"),
    )


def _update_reserve(reserve: Column, net: Column) -> Column:
    return F.least(F.greatest(reserve + net, F.lit(0.0)), F.lit(SOIL_CAPACITY))
