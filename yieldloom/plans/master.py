"""Master tables that join weather, NDVI and harvest data at the daily, monthly and season grains.

Raw readings are skewed, since one municipality may run most of the stations. They are therefore
aggregated to one row per municipality and day before any join. After that, group sizes are bounded
by the number of days, so joins and windows keyed on municipality are safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.seasons import season_start_date, season_label, season_start
from yieldloom.operators.columns import get_present_columns, union_all
from yieldloom.operators.partitioning import (
    fits_in_shuffle_partitions,
    is_small,
    repartition_if_small,
)
from yieldloom.plans.prepare import (
    HARVEST_KEY,
    named_readings,
    get_latest_harvests,
    filter_valid_dates,
)
from yieldloom.session import store
from yieldloom.settings import DAILY, GRAINS, MONTHLY, SEASON
from yieldloom.sources.schemas import (
    HARVEST_METRIC_COLUMNS,
    MEASURE_COLUMNS,
    double_columns_ddl,
)

SEASON_KEY = ("municipality", "season_start")
MONTH = ("obs_year", "obs_month")
MONTH_KEY = (*SEASON_KEY, *MONTH)
PANEL_KEY = ("grain", "municipality", "period_start")

# Maximum number of distinct soils for an array lookup; above this, a sort-based aggregate is cheaper.
MOST_LISTED_SOILS = 100

ROLLUP_MEASURES = (*MEASURE_COLUMNS, "ndvi")
MASTER_COLUMNS = (
    "municipality",
    "obs_date",
    "season",
    "season_start",
    *MONTH,
    "region",
    "soil",
    *ROLLUP_MEASURES,
    *HARVEST_METRIC_COLUMNS,
)

_SEASON = "season string, season_start int"
_MONTH = "obs_year int, obs_month int"
_VALUE_FIELDS_DDL = f"region string, soil string, {double_columns_ddl(*ROLLUP_MEASURES, *HARVEST_METRIC_COLUMNS)}"
SCHEMAS = {
    DAILY: f"municipality string, obs_date date, {_SEASON}, {_MONTH}, {_VALUE_FIELDS_DDL}",
    MONTHLY: f"municipality string, {_SEASON}, {_MONTH}, {_VALUE_FIELDS_DDL}",
    SEASON: f"municipality string, {_SEASON}, {_VALUE_FIELDS_DDL}",
}


def with_ndvi_periods(ndvi: DataFrame) -> DataFrame:
    """Filter cleaned NDVI readings to valid dates and replace the date with its season, year and month."""
    return (
        with_year_month(filter_valid_dates(ndvi))
        .withColumn("season_start", season_start("obs_date"))
        .drop("obs_date")
    )


def monthly_ndvi(readings: DataFrame) -> DataFrame:
    """Compute mean NDVI per municipality and month from the output of ``with_ndvi_periods``."""
    return readings.groupBy(*MONTH_KEY).agg(
        F.count("ndvi").alias("n_values"), F.avg("ndvi").alias("ndvi")
    )


def filter_study_municipalities(df: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Filter to the study's municipalities. For raw, skewed data use ``lookup_join`` instead."""
    return df.join(municipalities, "municipality", "left_semi")


def assign_climate_seasons(climate: DataFrame) -> DataFrame:
    """Keep cleaned climate readings that have a municipality, trim its name and add ``season_start``."""
    return named_readings(climate).withColumn("season_start", season_start("obs_date"))


def with_year_month(df: DataFrame) -> DataFrame:
    """Add the calendar year and month of ``obs_date``."""
    return df.selectExpr(
        "*", "year(obs_date) AS obs_year", "month(obs_date) AS obs_month"
    )


def collect_distinct_soils(stored_df: DataFrame) -> list[bytes]:
    """Collect distinct soils to speed up aggregation, or return an empty list if the table is small or has too many.

    Values are returned as bytes, since decoding would alter a name with an invalid encoding.
    """
    if is_small(stored_df):
        return []
    soil_rows = (
        stored_df.selectExpr("binary(soil) AS soil")
        .dropna()
        .distinct()
        .limit(MOST_LISTED_SOILS + 1)
        .collect()
    )
    return (
        sorted(bytes(row.soil) for row in soil_rows)
        if len(soil_rows) <= MOST_LISTED_SOILS
        else []
    )


def aggregate_daily_weather(
    climate: DataFrame, soils: Sequence[bytes] = ()
) -> DataFrame:
    """Aggregate readings per municipality and day, taking each measure's mean and the first non-null soil.

    ``climate`` comes from ``assign_climate_seasons``, and ``soils`` is its ``collect_distinct_soils`` result.
    A small input is repartitioned by municipality and season up front, so downstream steps share one shuffle.
    Input that is already partitioned this way is not shuffled again.
    """
    mean_aggs = [
        F.expr(f"avg({name}) AS {name}")
        for name in get_present_columns(climate, MEASURE_COLUMNS)
    ]
    grouped_by_day = repartition_if_small(climate, *SEASON_KEY).groupBy(
        *SEASON_KEY, "obs_date"
    )
    return grouped_by_day.agg(_first_soil("reading_id", soils), *mean_aggs)


def daily_master(
    climate: DataFrame,
    monthly_ndvi_df: DataFrame,
    harvests: DataFrame,
    municipalities: DataFrame,
    needs_harvest: bool = True,
    soils: Sequence[bytes] = (),
    needs_order: bool = True,
) -> DataFrame:
    """Aggregate climate readings by day and pass them to ``build_daily_master``.

    ``climate`` comes from ``assign_climate_seasons``, and ``soils`` is its ``collect_distinct_soils`` result.
    """
    daily_weather = aggregate_daily_weather(climate, soils)
    return build_daily_master(
        daily_weather,
        monthly_ndvi_df,
        harvests,
        municipalities,
        needs_harvest,
        needs_order,
    )


def build_daily_master(
    daily_weather: DataFrame,
    monthly_ndvi_df: DataFrame,
    harvests: DataFrame,
    municipalities: DataFrame,
    needs_harvest: bool = True,
    needs_order: bool = True,
) -> DataFrame:
    """Join daily weather to monthly NDVI and each season's latest harvest for the study's municipalities.

    Days without NDVI for their month are dropped, as are days without a harvest if ``needs_harvest`` is set.

    ``daily_weather`` has one row per municipality and day. The small tables are first combined into one row
    per municipality and season, so the weather, by far the largest side, is joined only once. That join
    always shuffles: both sides grow with the data, and downstream steps group by the same keys.

    A sort-merge join clusters each season's days, which keeps output files small. With ``needs_order=False``,
    a shuffle hash join builds a hash table of the seasons instead. That table cannot spill, so it is only
    used when the NDVI input that bounds its size fits in the shuffle partitions.
    """
    join_hint = (
        "merge"
        if needs_order or not fits_in_shuffle_partitions(monthly_ndvi_df)
        else "shuffle_hash"
    )
    season_facts = (
        filter_study_municipalities(
            monthly_ndvi_df.filter("ndvi IS NOT NULL"), municipalities
        )
        .groupBy(*SEASON_KEY)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(obs_month, ndvi))) AS ndvi_by_month"
            )
        )
        .withColumn("season", season_label("season_start"))
        .join(
            get_latest_harvests(harvests),
            list(HARVEST_KEY),
            "inner" if needs_harvest else "left",
        )
    )
    daily_df = (
        with_year_month(daily_weather)
        .join(season_facts.hint(join_hint), list(SEASON_KEY))
        .withColumn("ndvi", F.try_element_at("ndvi_by_month", "obs_month"))
        .filter("ndvi IS NOT NULL")
    )
    return daily_df.select(*get_present_columns(daily_df, MASTER_COLUMNS))


def master(daily_df: DataFrame, grain: str) -> DataFrame:
    """Build the master table for a grain. Rollups also group by soil and exclude days with a null region or soil."""
    if grain == DAILY:
        return daily_df
    valid_df = daily_df.filter("region IS NOT NULL AND soil IS NOT NULL")
    return _roll_up(valid_df, [*_get_period_columns(grain), "soil"])


def narrow_master(
    daily_df: DataFrame, grain: str, soils: Sequence[bytes] = ()
) -> DataFrame:
    """Build the master table for a grain with exactly one row per municipality and ``period_start``.

    All days are included, and each period takes its earliest non-null soil.
    ``soils`` is the ``collect_distinct_soils`` result for ``daily_df``.
    """
    grain_df = (
        daily_df
        if grain == DAILY
        else _roll_up(
            daily_df, _get_period_columns(grain), _first_soil("obs_date", soils)
        )
    )
    period_start = {
        DAILY: F.col("obs_date"),
        MONTHLY: F.expr("make_date(obs_year, obs_month, 1)"),
        SEASON: season_start_date("season_start"),
    }[grain]
    return grain_df.select(period_start.alias("period_start"), "*")


def build_seasons_with_day_counts(daily_df: DataFrame) -> DataFrame:
    """Roll up to one row per municipality and season, with the day count in ``n_days``."""
    return _roll_up(
        daily_df.withColumn("n_days", F.lit(1)), (), _first_soil("obs_date")
    )


def panel(
    daily_df: DataFrame,
    measures: Sequence[str] = ROLLUP_MEASURES,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Union the narrow master tables of the given grains, labelling each row with its ``grain``.

    The daily table is pruned to the requested ``measures`` and computed only once.
    """
    pruned_df = daily_df.drop(
        *(name for name in ROLLUP_MEASURES if name not in measures)
    )
    soils = []
    if len(grains) > 1:
        pruned_df = store(pruned_df, "days")
        soils = collect_distinct_soils(pruned_df)
    return union_all(
        narrow_master(pruned_df, grain, soils)
        .drop("obs_date", *MONTH)
        .select(F.lit(grain).alias("grain"), "*")
        for grain in grains
    )


def sort_by_panel_keys(df: DataFrame) -> DataFrame:
    """Sort a study table by whichever grain, municipality, time and soil keys it contains."""
    sort_keys = get_present_columns(
        df, ["grain", *SEASON_KEY, "season", "period_start", "obs_date", *MONTH, "soil"]
    )
    return df.orderBy(*sort_keys) if sort_keys else df


def _get_period_columns(grain: str) -> tuple[str, ...]:
    return {MONTHLY: MONTH, SEASON: ()}[grain]


def _first_soil(order_by: str, soils: Sequence[bytes] = ()) -> Column:
    """Return an aggregate expression for the first non-null soil, ordered by ``order_by``.

    Aggregating a string makes Spark sort all rows. Aggregating its index in ``soils``
    (from ``collect_distinct_soils``) allows a hash aggregate instead.
    """
    if not soils:
        return F.expr(
            f"min_by(soil, {order_by}) FILTER (WHERE soil IS NOT NULL) AS soil"
        )
    soil_array = F.lit(list(soils)).cast("array<string>")
    soil_index = F.min_by(
        F.array_position(soil_array, F.col("soil")),
        F.when(F.isnotnull("soil"), F.col(order_by)),
    )
    return F.element_at(soil_array, soil_index.cast("int")).alias("soil")


def _roll_up(
    daily_df: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum rain and average the other measures. Season-level columns are preserved as grouping keys."""
    season_columns = [
        name
        for name in daily_df.columns
        if name not in ("obs_date", *MONTH, "soil", "n_days", *ROLLUP_MEASURES)
    ]
    measure_aggs = [
        F.expr(
            "coalesce(sum(rain), 0D) AS rain"
            if name == "rain"
            else f"avg({name}) AS {name}"
        )
        for name in get_present_columns(daily_df, ROLLUP_MEASURES)
    ]
    rollup_df = daily_df.groupBy(*season_columns, *group_keys).agg(
        F.expr("int(count(*)) AS n_days"), *measure_aggs, *extra_aggs
    )
    return rollup_df.select(*get_present_columns(rollup_df, daily_df.columns))
