"""Daily and seasonal time-series analyses of the daily master table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.functions.agronomy import to_tonnes
from yieldloom.functions.numbers import null_to_zero, round_to_six_decimals
from yieldloom.functions.seasons import season_label, season_start, parse_iso_date
from yieldloom.functions.text import strip
from yieldloom.operators.statistics import compute_regression_metrics
from yieldloom.plans.features import (
    ROLLING_SUM_WINDOWS,
    impute_missing_weather,
    with_row_features,
)
from yieldloom.plans.master import SEASON_KEY

# Sowing is estimated from the onset of rain within a (month, day) window in the season's first year.
SOWING_WINDOW_START = (10, 1)
SOWING_WINDOW_END = (11, 30)
ONSET_DAYS = 7
ONSET_RAIN = 20

# Growing degree days (GDD) from sowing to flowering and to maturity.
FLOWERING_GDD = 600
MATURITY_GDD = 1500


def compute_calendar_rolling_sums(daily: DataFrame) -> DataFrame:
    """Sum rain and GDD over rolling calendar-day windows per season; null if under half the days are present."""
    season_window = Window.partitionBy(*SEASON_KEY).orderBy("day_no")
    frames = {
        length: season_window.rangeBetween(1 - length, Window.currentRow)
        for length in ROLLING_SUM_WINDOWS
    }
    days = (
        with_row_features(daily, ["gdd"])
        .fillna(0.0, ["rain", "gdd"])
        .withColumn("day_no", F.unix_date("obs_date"))
    )
    counts = {length: F.count("*").over(frame) for length, frame in frames.items()}
    return days.select(
        "municipality",
        "obs_date",
        *(
            count.cast("int").alias(f"days_{length}")
            for length, count in counts.items()
        ),
        *(
            F.when(counts[length] >= length / 2, F.sum(name).over(frame)).alias(
                f"{name}_{length}"
            )
            for name in ("rain", "gdd")
            for length, frame in frames.items()
        ),
    )


def compute_season_totals(daily: DataFrame) -> DataFrame:
    """Compute total rainfall and mean NDVI per municipality and season."""
    return daily.groupBy(*SEASON_KEY, "season").agg(
        null_to_zero(F.sum("rain")).alias("rain_total"),
        F.avg("ndvi").alias("ndvi_mean"),
    )


def compute_season_to_date(daily: DataFrame) -> DataFrame:
    """Compute season-to-date rainfall, GDD and stress days, using the same imputation as the model features."""
    imputed = with_row_features(
        impute_missing_weather(with_row_features(daily, ["gdd"])),
        ["heat_flag", "dry_flag"],
    )
    return imputed.groupBy(*SEASON_KEY).agg(
        F.count("*").cast("int").alias("n_days"),
        F.max("obs_date").alias("last_day"),
        F.sum("rain").alias("rain_total"),
        F.sum("gdd").alias("gdd_total"),
        F.sum("heat_flag").cast("int").alias("heat_days"),
        F.sum("dry_flag").cast("int").alias("dry_days"),
    )


def lag_by_label_order(totals: DataFrame) -> DataFrame:
    """Add lagged totals in lexicographic order of season label, where ``99/00`` sorts after ``23/24``."""
    label_window = Window.partitionBy("municipality").orderBy("season", "season_start")
    lag_columns = ("season", "rain_total", "ndvi_mean")
    return totals.withColumns(
        {f"prev_{name}": F.lag(name).over(label_window) for name in lag_columns}
    )


def lag_by_adjacent_season(totals: DataFrame) -> DataFrame:
    """Add the preceding season's totals, or null after a gap; ``seasons_skipped`` holds the gap length."""
    municipality_window = Window.partitionBy("municipality").orderBy("season_start")
    skipped = (
        F.col("season_start") - F.lag("season_start").over(municipality_window) - 1
    )
    lags = {
        f"prev_{name}": F.when(skipped == 0, F.lag(name).over(municipality_window))
        for name in ("rain_total", "ndvi_mean")
    }
    return totals.withColumns({"seasons_skipped": skipped, **lags})


def find_dry_spells(daily: DataFrame) -> DataFrame:
    """Find runs of consecutive dry days using gaps and islands: date minus row number is constant within a run."""
    dry_days = with_row_features(daily, ["heat_flag", "dry_flag"]).filter(
        "dry_flag = 1"
    )
    dry_day_no = F.row_number().over(
        Window.partitionBy("municipality").orderBy("obs_date")
    )
    return (
        dry_days.withColumn("spell", F.unix_date("obs_date") - dry_day_no)
        .groupBy("municipality", "spell")
        .agg(
            F.min("obs_date").alias("first_day"),
            F.max("obs_date").alias("last_day"),
            F.min_by("season", "obs_date").alias("season"),
            F.count("*").cast("int").alias("n_days"),
            F.sum("heat_flag").cast("int").alias("heat_days"),
        )
        .drop("spell")
    )


def get_reported_sowing_days(reports: DataFrame) -> DataFrame:
    """Return ``reported_day`` per municipality and season from the latest report with an in-season sowing date."""
    parsed = reports.select("*", parse_iso_date("sowing_date").alias("day")).withColumn(
        "season_start", season_start("day")
    )
    valid = parsed.filter(season_label("season_start") == strip("season"))
    by_season = valid.groupBy(
        strip("municipality").alias("municipality"), "season_start"
    )
    return by_season.agg(F.max_by("day", "sowing_id").alias("reported_day"))


def aggregate_by_growth_stage(
    daily: DataFrame, sowing_days: DataFrame | None = None
) -> DataFrame:
    """Aggregate rainfall, GDD and stress metrics per municipality, season and growth stage.

    If ``sowing_days`` has no date, sowing defaults to the first day in the sowing window whose trailing
    weekly rainfall reaches ``ONSET_RAIN``, or else to the window's last day. Development is measured in
    thermal time: mean observed GDD since sowing multiplied by elapsed days, so missing observations
    do not delay it. Each day is assigned to one of ``pre_sowing``, ``vegetative``,
    ``reproductive`` or ``mature``.
    """
    reported_day_no = (
        F.lit(None) if sowing_days is None else F.unix_date("reported_day")
    )
    daily = (
        daily
        if sowing_days is None
        else daily.join(sowing_days, list(SEASON_KEY), "left")
    )
    season_window = Window.partitionBy(*SEASON_KEY).orderBy("day_no")
    full_season_window = season_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_no = F.col("day_no")
    sowing_start, sowing_end = (
        F.unix_date(F.make_date("season_start", F.lit(month), F.lit(day)))
        for month, day in (SOWING_WINDOW_START, SOWING_WINDOW_END)
    )
    is_onset = day_no.between(sowing_start, sowing_end) & (
        round_to_six_decimals("week_rain") >= ONSET_RAIN
    )
    age_days = day_no - F.col("sown") + 1
    thermal_time = round_to_six_decimals(
        null_to_zero(F.avg(F.when(age_days > 0, F.col("gdd"))).over(season_window))
        * age_days
    )
    stage = (
        F.when(age_days <= 0, "pre_sowing")
        .when(F.col("development") < FLOWERING_GDD, "vegetative")
        .when(F.col("development") < MATURITY_GDD, "reproductive")
        .otherwise("mature")
    )
    days = (
        with_row_features(daily, ["gdd", "vpd", "heat_flag", "dry_flag"])
        .withColumn("day_no", F.unix_date("obs_date"))
        .withColumn(
            "week_rain",
            F.sum("rain").over(season_window.rangeBetween(1 - ONSET_DAYS, 0)),
        )
        .withColumn(
            "sown",
            F.coalesce(
                reported_day_no,
                F.min(F.when(is_onset, day_no)).over(full_season_window),
                sowing_end,
            ),
        )
        .withColumn("thermal_time", thermal_time)
        .withColumn("development", F.max("thermal_time").over(season_window))
    )
    return days.groupBy(
        *SEASON_KEY,
        "season",
        F.date_from_unix_date("sown").alias("sowing_day"),
        stage.alias("stage"),
        "yield_sc_ha",
    ).agg(
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        F.count("*").cast("int").alias("n_days"),
        null_to_zero(F.sum("rain")).alias("rain_total"),
        null_to_zero(F.sum("gdd")).alias("gdd_total"),
        F.sum("heat_flag").cast("int").alias("heat_days"),
        F.sum("dry_flag").cast("int").alias("dry_days"),
        F.avg("vpd").alias("vpd_mean"),
        F.avg("ndvi").alias("ndvi_mean"),
    )


def evaluate_naive_forecasts(seasons: DataFrame) -> DataFrame:
    """Score three baseline forecasts per season: previous yield, historical mean yield and their average.

    ``seasons`` has one row per municipality and season. Metrics are reported in sacks per hectare and in tonnes.
    """
    municipality_window = Window.partitionBy("municipality").orderBy("season_start")
    forecasts = (
        seasons.withColumns(
            {
                "previous": F.lag("yield_sc_ha").over(municipality_window),
                "history": F.avg("yield_sc_ha").over(
                    municipality_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
        .filter("previous IS NOT NULL")
        .withColumn("ensemble", F.expr("(previous + history) / 2"))
        .unpivot(
            ["season_start", "area", "production", "yield_sc_ha"],
            ["previous", "history", "ensemble"],
            "model",
            "sacks",
        )
        .withColumn("tonnes", to_tonnes("sacks"))
        .selectExpr(
            "season_start",
            "model",
            "stack(2, 'sc_ha', yield_sc_ha, sacks, 'tonnes', production, tonnes) AS (unit, actual, predicted)",
        )
    )
    return compute_regression_metrics(
        forecasts, "actual", "predicted", ["season_start", "model", "unit"]
    )
