"""Agronomic features derived from the master tables.

There are three feature sets. Model features reset their rolling windows every season. Extended
features use windows that span a municipality's seasons and add the water reserve. Synergy features
use windows over the whole sorted table and are only used for exploratory correlation analysis.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.functions import agronomy
from yieldloom.functions.numbers import round_to_six_decimals
from yieldloom.operators.columns import get_present_columns
from yieldloom.operators.partitioning import repartition_by_size
from yieldloom.operators.windows import (
    RollingSumSpec,
    blockwise_rolling_sums,
    rolling_sums,
    with_previous_period,
)
from yieldloom.plans.master import PANEL_KEY, SEASON_KEY
from yieldloom.plans.water import RESERVE_FEATURES
from yieldloom.sources.schemas import WEATHER_COLUMNS

ROLLING_SUM_WINDOWS = (30, 60, 90)
STRESS_WINDOW = 30

BASE_FEATURES = (*WEATHER_COLUMNS, "ndvi")
AGRONOMIC_FEATURES = ("gdd", "vpd")
STRESS_FEATURES = ("heat_30", "dry_30")
ACCUMULATED_FEATURES = ("rain_30", "rain_60", "rain_90", "gdd_30", "gdd_60", "gdd_90")
INTERACTION_FEATURES = ("ndvi_x_rs", "ndvi_x_rain_90", "ndvi_x_gdd_90")
POLYNOMIAL_FEATURES = ("ndvi_sq", "tmed_sq", "tmed_dev_sq")
LAG_FEATURES = ("prev_rain_total", "prev_ndvi_mean")

# Sequence model inputs, in feature vector order.
FEATURE_GROUPS = {
    "base": BASE_FEATURES,
    "agronomic": AGRONOMIC_FEATURES,
    "stress": STRESS_FEATURES,
    "accumulated": ACCUMULATED_FEATURES,
    "interaction": INTERACTION_FEATURES,
    "polynomial": POLYNOMIAL_FEATURES,
    "lag": LAG_FEATURES,
}
MODEL_FEATURES = tuple(name for group in FEATURE_GROUPS.values() for name in group)

_EXTENDED_TERMS = (
    "drought_flag",
    "rain_90_x_gdd_90",
    "ndvi_x_rain_90",
    "ndvi_x_gdd_90",
    "ndvi_x_rs",
    "tmed_sq",
    "ndvi_sq",
    "tmed_dev_sq",
)
_EXTENDED_LAGS = ("prev_rain_mean", "prev_ndvi_mean")
EXTENDED_FEATURES = (
    *BASE_FEATURES,
    *AGRONOMIC_FEATURES,
    *ACCUMULATED_FEATURES,
    *STRESS_FEATURES,
    *_EXTENDED_TERMS,
    *_EXTENDED_LAGS,
    *RESERVE_FEATURES,
)

_SYNERGY_TERMS = (
    "rain_90_x_gdd_90",
    "ndvi_x_rs",
    "ndvi_x_rain_90",
    "tmed_sq",
    "tmed_dev_sq",
)
SYNERGY_FEATURES = (
    "yield_exact",
    "ndvi",
    "rain",
    "rs",
    "tmed",
    "gdd",
    "vpd_tmax",
    "rain_90",
    "gdd_90",
    *_SYNERGY_TERMS,
    *STRESS_FEATURES,
)


def _multiply(left: str, right: str) -> Column:
    return F.expr(f"{left} * {right}")


# Row-level features: name -> (function, input columns).
_ROW_FEATURE_DEFINITIONS = {
    "yield_exact": (agronomy.sacks_per_hectare, ("production", "area")),
    "gdd": (agronomy.growing_degree_days, ("tmax", "tmin")),
    "vpd": (agronomy.vapour_pressure_deficit, ("tmed", "rh")),
    "vpd_tmax": (
        lambda tmax, rh: agronomy.vapour_pressure_deficit(tmax, rh, floor=None),
        ("tmax", "rh"),
    ),
    "heat_flag": (
        lambda tmax: agronomy.heat_flag(round_to_six_decimals(tmax)),
        ("tmax",),
    ),
    "dry_flag": (
        lambda rain: agronomy.dry_flag(round_to_six_decimals(rain)),
        ("rain",),
    ),
    "drought_flag": (
        lambda rain: agronomy.drought_flag(round_to_six_decimals(rain)),
        ("rain_60",),
    ),
    "ndvi_x_rs": (_multiply, ("ndvi", "rs")),
    "ndvi_x_rain_90": (_multiply, ("ndvi", "rain_90")),
    "ndvi_x_gdd_90": (_multiply, ("ndvi", "gdd_90")),
    "rain_90_x_gdd_90": (_multiply, ("rain_90", "gdd_90")),
    "ndvi_sq": (_multiply, ("ndvi", "ndvi")),
    "tmed_sq": (_multiply, ("tmed", "tmed")),
    "tmed_dev_sq": (agronomy.optimum_deviation, ("tmed",)),
}

# Previous-season lag features: name -> (aggregate function, input columns).
_LAG_FEATURE_DEFINITIONS = {
    "prev_rain_total": (F.sum, ("rain",)),
    "prev_rain_mean": (F.avg, ("rain",)),
    "prev_ndvi_mean": (F.avg, ("ndvi",)),
}


def _build_available_features(
    df: DataFrame, definitions: dict, feature_names: Iterable[str]
) -> dict[str, Column]:
    available_columns = set(df.columns)
    requested_features = ((name, *definitions[name]) for name in feature_names)
    return {
        name: function(*inputs)
        for name, function, inputs in requested_features
        if available_columns.issuperset(inputs)
    }


def with_row_features(df: DataFrame, feature_names: Iterable[str]) -> DataFrame:
    """Add the requested row-level features, skipping any whose input columns are missing."""
    return df.withColumns(
        _build_available_features(df, _ROW_FEATURE_DEFINITIONS, feature_names)
    )


def with_lags(
    df: DataFrame, feature_names: Iterable[str], series_keys: Sequence[str]
) -> DataFrame:
    """Add lag features from each series' most recent prior season, skipping any whose input columns are missing."""
    return with_previous_period(
        df,
        _build_available_features(df, _LAG_FEATURE_DEFINITIONS, feature_names),
        series_keys,
        "season_start",
    )


def build_rolling_specs(
    df: DataFrame,
    window_sizes: Sequence[int] = ROLLING_SUM_WINDOWS,
    half_full: bool = False,
) -> list[RollingSumSpec]:
    """Build specs for the rolling rain sums, degree-day sums and stress counts whose inputs are in ``df``.

    With ``half_full``, a result is null until its window is at least half full; otherwise one value is enough.
    """
    sum_specs = [
        (f"{column}_{window_size}", column, window_size)
        for column in ("rain", "gdd")
        for window_size in window_sizes
    ]
    count_specs = [
        (f"{stress}_{STRESS_WINDOW}", f"{stress}_flag", STRESS_WINDOW)
        for stress in ("heat", "dry")
    ]
    available_columns = set(df.columns)
    return [
        RollingSumSpec(name, column, window_size, window_size // 2 if half_full else 1)
        for name, column, window_size in count_specs + sum_specs
        if column in available_columns
    ]


def build_model_features(master: DataFrame) -> DataFrame:
    """Add the model features to a master table of any grain. Rolling sums apply only to the daily grain."""
    # Partition by municipality so the within-season windows and cross-season lags share one shuffle.
    df = with_row_features(
        repartition_by_size(master, "municipality"), AGRONOMIC_FEATURES
    )
    if "obs_date" in master.columns:
        daily_df = with_row_features(
            impute_missing_weather(df), ["heat_flag", "dry_flag"]
        )
        df = rolling_sums(
            daily_df,
            build_rolling_specs(daily_df, half_full=True),
            SEASON_KEY,
            ["obs_date"],
        )
    lagged_df = with_lags(df, LAG_FEATURES, ["municipality"])
    features_df = with_row_features(
        lagged_df, [*INTERACTION_FEATURES, *POLYNOMIAL_FEATURES]
    )
    return features_df.select(
        *df.columns,
        *get_present_columns(
            features_df, [*INTERACTION_FEATURES, *POLYNOMIAL_FEATURES, *LAG_FEATURES]
        ),
    )


def impute_missing_weather(daily_df: DataFrame) -> DataFrame:
    """Fill missing rain and degree days with 0, and missing maximum temperature with the day's mean."""
    filled_df = daily_df.fillna(0.0, get_present_columns(daily_df, ["rain", "gdd"]))
    if {"tmax", "tmed"}.issubset(daily_df.columns):
        return filled_df.withColumn("tmax", F.coalesce("tmax", "tmed"))
    return filled_df


def extended_features(panel: DataFrame) -> DataFrame:
    """Add ``EXTENDED_FEATURES`` to a panel that has water reserves. Nulls are not imputed, and windows span seasons."""
    series_keys = ["grain", "municipality"]
    df = with_row_features(
        repartition_by_size(panel, *series_keys),
        [*AGRONOMIC_FEATURES, "heat_flag", "dry_flag"],
    )
    rolling_df = rolling_sums(
        df, build_rolling_specs(df), series_keys, ["season_start", "period_start"]
    )
    return with_row_features(
        with_lags(rolling_df, _EXTENDED_LAGS, series_keys), _EXTENDED_TERMS
    )


def build_synergy_features(panel: DataFrame) -> DataFrame:
    """Compute ``SYNERGY_FEATURES`` for the panel, with rolling windows partitioned only by grain."""
    df = with_row_features(
        panel, ["yield_exact", "gdd", "vpd_tmax", "heat_flag", "dry_flag"]
    )
    df = df.select(
        *PANEL_KEY, *get_present_columns(df, SYNERGY_FEATURES), "heat_flag", "dry_flag"
    )
    rolling_df = blockwise_rolling_sums(
        df, build_rolling_specs(df, [90]), ["grain"], ["municipality", "period_start"]
    )
    return with_row_features(rolling_df, _SYNERGY_TERMS).select(
        *PANEL_KEY, *SYNERGY_FEATURES
    )
