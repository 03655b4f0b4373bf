"""Transformations on individual station readings, before daily aggregation.

The data can be heavily skewed by municipality at this level, so nothing here shuffles all of a
municipality's readings into a single partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.functions import agronomy
from yieldloom.functions.numbers import finite_or_null
from yieldloom.functions.seasons import season_label, season_start, parse_iso_date
from yieldloom.functions.text import strip
from yieldloom.operators.joins import lookup_join
from yieldloom.operators.ordering import with_global_row_number
from yieldloom.operators.windows import blockwise_rolling_sums
from yieldloom.plans.features import (
    ACCUMULATED_FEATURES,
    STRESS_FEATURES,
    build_rolling_specs,
    with_row_features,
)
from yieldloom.plans.master import SEASON_KEY
from yieldloom.plans.prepare import (
    HARVEST_KEY,
    named_readings,
    get_latest_harvests,
    with_finite_measures,
)
from yieldloom.sources.schemas import (
    HARVEST_METRIC_COLUMNS,
    LOCATION_COLUMNS,
    WEATHER_COLUMNS,
)

QUANTILE_LEVELS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Quantile rank error is about 1 / QUANTILE_ACCURACY; distinct count error is about 0.8%.
QUANTILE_ACCURACY = 1000
SKETCH_BITS = 14


def _with_stress_flags(readings: DataFrame) -> DataFrame:
    """Add heat and dry flags without rounding, since individual readings have no floating-point error from averaging."""
    return readings.withColumns(
        {"heat_flag": agronomy.heat_flag("tmax"), "dry_flag": agronomy.dry_flag("rain")}
    )


def compute_agronomic_indices(raw_readings: DataFrame) -> DataFrame:
    """Compute degree days, both vapour-pressure deficits, squared temperature deviation and stress flags per reading."""
    feature_names = ["gdd", "vpd", "vpd_tmax", "tmed_dev_sq"]
    features_df = _with_stress_flags(
        with_row_features(with_finite_measures(raw_readings), feature_names)
    )
    return features_df.select("reading_id", *feature_names, "heat_flag", "dry_flag")


def enrich_readings(
    raw_readings: DataFrame, monthly_ndvi_df: DataFrame, harvests: DataFrame
) -> DataFrame:
    """Enrich each raw reading with its season, its month's NDVI and its season's latest harvest.

    NDVI and harvests are first combined into one row per municipality and season, so the readings are joined once.
    """
    harvest_columns = ["report_id", "region", *HARVEST_METRIC_COLUMNS]
    month_start_sql = "make_date(obs_year, obs_month, 1)"
    season_facts = (
        monthly_ndvi_df.groupBy(
            "municipality", season_label("season_start").alias("season")
        )
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct({month_start_sql}, ndvi))) AS ndvi_by_month"
            )
        )
        .join(
            get_latest_harvests(harvests).select(*HARVEST_KEY, *harvest_columns),
            list(HARVEST_KEY),
            "full",
        )
    )
    readings = (
        raw_readings.select(
            "reading_id",
            strip("municipality").alias("municipality"),
            parse_iso_date("obs_date").alias("obs_date"),
        )
        .withColumn("season_start", season_start("obs_date"))
        .withColumn("season", season_label("season_start"))
    )
    ndvi = F.try_element_at("ndvi_by_month", F.trunc("obs_date", "month"))
    return lookup_join(readings, season_facts, HARVEST_KEY).select(
        *readings.columns, ndvi.alias("ndvi"), *harvest_columns
    )


def compute_panel_row_numbers(climate: DataFrame) -> DataFrame:
    """Number readings in municipality and time order: globally, per municipality and per municipality-season.

    Groups are contiguous in the global order, so a row's number in a group follows from its offset to the first row.
    """
    sort_keys = ["municipality", "obs_date", "reading_id"]
    indexed_df = with_global_row_number(
        named_readings(climate).select(*sort_keys), sort_keys, "panel_position"
    )
    indexed_df = indexed_df.withColumn("season_start", season_start("obs_date"))
    group_offsets = (
        indexed_df.groupBy(*SEASON_KEY)
        .agg(F.min("panel_position").alias("season_first"))
        .withColumn(
            "municipality_first",
            F.min("season_first").over(Window.partitionBy("municipality")),
        )
    )
    return lookup_join(indexed_df, group_offsets, SEASON_KEY, "inner").selectExpr(
        "reading_id",
        "municipality",
        "obs_date",
        "season_start",
        "panel_position",
        "panel_position - municipality_first + 1 AS municipality_position",
        "panel_position - season_first + 1 AS season_position",
    )


def compute_reading_rolling_sums(climate: DataFrame) -> DataFrame:
    """Compute rolling rain sums, degree-day sums and stress counts over each municipality's readings, across seasons."""
    key_columns = ["reading_id", "municipality", "obs_date"]
    df = _with_stress_flags(with_row_features(named_readings(climate), ["gdd"]))
    df = df.select(*key_columns, "rain", "gdd", "heat_flag", "dry_flag")
    rolling_df = blockwise_rolling_sums(
        df, build_rolling_specs(df), ["municipality"], ["obs_date", "reading_id"]
    )
    return rolling_df.select(*key_columns, *ACCUMULATED_FEATURES, *STRESS_FEATURES)


def compute_weather_quantiles(climate: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate percentiles of each measure per municipality."""
    levels_sql = ", ".join(f"{level}D" for level in QUANTILE_LEVELS.values())
    summaries_sql = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS n_values, min({name}) AS min_value, "
        f"max({name}) AS max_value, percentile_approx({name}, array({levels_sql}), {QUANTILE_ACCURACY}) AS levels)"
        for name in WEATHER_COLUMNS
    )
    return (
        named_readings(climate)
        .groupBy("municipality")
        .agg(F.expr(f"array({summaries_sql}) AS summaries"))
        .select("municipality", F.inline("summaries"))
        .filter("n_values > 0")
        .withColumns(
            {name: F.get("levels", index) for index, name in enumerate(QUANTILE_LEVELS)}
        )
        .drop("levels")
    )


def estimate_network_size(raw_readings: DataFrame) -> DataFrame:
    """Estimate distinct municipalities, stations and municipality-days per season and overall (``all``).

    A theta sketch union keeps the smallest hashes, so estimates are unaffected by duplicates or row order.
    """
    has_coordinates = (
        finite_or_null("latitude").isNotNull() & finite_or_null("longitude").isNotNull()
    )
    key_hashes = {
        "municipalities": F.xxhash64("municipality"),
        "stations": F.when(
            has_coordinates, F.xxhash64("municipality", *LOCATION_COLUMNS)
        ),
        "municipality_days": F.xxhash64("municipality", "obs_date"),
    }
    readings = named_readings(raw_readings).withColumn(
        "obs_date", parse_iso_date("obs_date")
    )
    sketches = readings.groupBy(season_start("obs_date").alias("season_start")).agg(
        F.count("*").alias("n_readings"),
        *(
            F.theta_sketch_agg(key_hash, SKETCH_BITS).alias(name)
            for name, key_hash in key_hashes.items()
        ),
    )
    return (
        sketches.filter("season_start IS NOT NULL")
        .withColumn(
            "season", F.explode(F.array(season_label("season_start"), F.lit("all")))
        )
        .groupBy("season")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            *(
                F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(
                    name
                )
                for name in key_hashes
            ),
        )
    )
