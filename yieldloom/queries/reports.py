"""Reports on data quality, correlations and the results of earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from yieldloom.jobs import reports, tables
from yieldloom.plans import features, master, quality, seasonal
from yieldloom.session import store
from yieldloom.settings import DAILY, GRAINS, MONTHLY, SEASON
from yieldloom.sources import schemas
from yieldloom.study import Study


def missing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the missing-value rate for each column of the master tables, highest first."""
    daily = store(Study(spark, source_dir).daily(), "days")
    rollups = {grain: master.narrow_master(daily, grain) for grain in (MONTHLY, SEASON)}
    return quality.missing_values({DAILY: daily, **rollups})


def master_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the row count, municipality count, time range and mean yield of each grain's master table."""
    return quality.panel_overview(Study(spark, source_dir).panel(measures=()))


def climate_column_pruning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the climate data and classify each column as kept, empty or dropped as a location column."""
    return quality.column_decisions(
        Study(spark, source_dir).raw.as_delivered(schemas.CLIMATE_READINGS)
    )


def harvest_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate (municipality, season) keys in the harvest reports."""
    return quality.key_conflicts(Study(spark, source_dir).harvests())


def rejected_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the raw rows rejected by each cleaning rule and the rows retained."""
    study = Study(spark, source_dir)
    sources = map(
        study.raw.read,
        (schemas.CLIMATE_READINGS, schemas.NDVI_READINGS, schemas.HARVEST_REPORTS),
    )
    return quality.row_outcomes(
        *sources, study.municipalities(), study.settings.growing_months
    )


def source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report source coverage per study municipality and why days are excluded from the master table."""
    study = Study(spark, source_dir)
    return quality.coverage(
        study.climate(), study.ndvi_months(), study.harvests(), study.municipalities()
    )


def feature_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the availability and completeness of the model features at each grain."""
    daily = store(Study(spark, source_dir).daily(), "days")
    features_by_grain = {
        grain: features.build_model_features(master.master(daily, grain))
        for grain in GRAINS
    }
    return quality.feature_availability(features_by_grain)


def outlier_floor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the training data excluded by the minimum yield threshold, per grain and season."""
    study = Study(spark, source_dir)
    return quality.floor_effect(study.panel(measures=()), study.settings.yield_floor)


def forecast_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute R-squared and RMSE for the naive forecasts used as model baselines."""
    return seasonal.evaluate_naive_forecasts(
        master.narrow_master(Study(spark, source_dir).daily(), SEASON)
    )


def monthly_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute pairwise correlations of yield and the main monthly features."""
    study = Study(spark, source_dir)
    tables.build_features_from_sources(study, MONTHLY)
    return reports.correlate_monthly_features(study)


def synergy_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute pairwise correlations of yield, climate, stress and interaction features at every grain."""
    return reports.correlate_synergies(Study(spark, source_dir))


def log_last_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each model's scores from the last summary block of every run log."""
    return reports.get_latest_scores(Study(spark, source_dir).raw.read(schemas.RUN_LOG))


def results_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the results report for every run log, defaulting to zeros for logs without results."""
    study = Study(spark, source_dir)
    return reports.write_results_report(study, study.raw.read(schemas.RUN_LOG))
