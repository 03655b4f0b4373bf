"""Queries for daily, monthly and seasonal agronomic features and soil water balances."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.jobs import tables
from yieldloom.operators.tally import MetricsObserver
from yieldloom.plans import features, seasonal, water
from yieldloom.plans.master import PANEL_KEY
from yieldloom.session import store
from yieldloom.settings import DAILY, MONTHLY, SEASON
from yieldloom.sources.schemas import SOWING_REPORTS
from yieldloom.study import Study

log = logging.getLogger(__name__)


def daily_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the daily master with indices, rolling sums, stress counts, interactions and lags."""
    return tables.build_features_from_sources(Study(spark, source_dir), DAILY)


def monthly_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly master with indices, interactions, squared terms and lags."""
    return tables.build_features_from_sources(Study(spark, source_dir), MONTHLY)


def season_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the season master with indices, interactions, squared terms and lags."""
    return tables.build_features_from_sources(Study(spark, source_dir), SEASON)


def extended_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the extended features for every grain, including cross-season windows and the water reserve."""
    return (
        Study(spark, source_dir)
        .extended_features()
        .select(*PANEL_KEY, "season_start", *features.EXTENDED_FEATURES)
    )


def synergy_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build exploratory features for every grain, using windows over the entire sorted table."""
    return features.build_synergy_features(
        Study(spark, source_dir).panel(features.BASE_FEATURES)
    )


def rolling_calendar_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute rolling rainfall and degree-day sums over 30, 60 and 90 calendar days rather than rows."""
    return seasonal.compute_calendar_rolling_sums(Study(spark, source_dir).daily())


def season_lag_label_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lag season totals in lexicographic label order, matching earlier studies."""
    return seasonal.lag_by_label_order(
        seasonal.compute_season_totals(Study(spark, source_dir).daily())
    )


def season_lag_adjacent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lag season totals across consecutive seasons only."""
    return seasonal.lag_by_adjacent_season(
        seasonal.compute_season_totals(Study(spark, source_dir).daily())
    )


def dry_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find runs of consecutive dry days and count the heat stress days in each."""
    return seasonal.find_dry_spells(Study(spark, source_dir).daily())


def growth_stage_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate rainfall, heat and stress metrics by growth stage, based on degree days since sowing."""
    return seasonal.aggregate_by_growth_stage(Study(spark, source_dir).daily())


def reported_growth_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate rainfall, heat and stress metrics by growth stage, using reported sowing dates where available."""
    study = Study(spark, source_dir)
    return seasonal.aggregate_by_growth_stage(
        study.daily(), seasonal.get_reported_sowing_days(study.raw.read(SOWING_REPORTS))
    )


def annual_water_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each municipality's annual water reserve, with prior-year values."""
    return water.compute_annual_balance(Study(spark, source_dir).year_rows())


def daily_soil_water(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the daily soil water reserve, overflow and deficit."""
    return water.compute_daily_soil_water(Study(spark, source_dir).year_rows())


def water_reserve_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each daily master row to the water reserve and rainfall for the year before its season."""
    joined = Study(spark, source_dir).daily_with_reserves()
    days = joined.select("municipality", "obs_date", "season", *water.RESERVE_FEATURES)
    observer = MetricsObserver(days, mean=F.avg("prev_reserve"))
    stored = store(observer.rows, "days")
    log.info(
        "Mean water reserve attached to %(n_rows)d days: %(mean)s mm", observer.result()
    )
    return stored
