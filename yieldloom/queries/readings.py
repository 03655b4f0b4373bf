"""Queries on individual station readings: enrichment, ranking, rolling sums and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from yieldloom.plans import master, readings
from yieldloom.sources.schemas import CLIMATE_READINGS
from yieldloom.study import Study


def reading_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich raw readings with season, NDVI and harvest data, keeping unmatched readings."""
    study = Study(spark, source_dir)
    ndvi_months = master.filter_study_municipalities(
        study.ndvi_months(), study.municipalities()
    )
    return readings.enrich_readings(
        study.raw.read(CLIMATE_READINGS), ndvi_months, study.harvests()
    )


def reading_agronomic_indices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute degree days, vapour-pressure deficits and stress flags for every raw reading."""
    return readings.compute_agronomic_indices(
        Study(spark, source_dir).raw.read(CLIMATE_READINGS)
    )


def panel_sort_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each cleaned reading a row number globally, within its municipality and within its season."""
    return readings.compute_panel_row_numbers(Study(spark, source_dir).climate())


def reading_rolling_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute rolling sums and stress counts over each municipality's unaggregated readings."""
    return readings.compute_reading_rolling_sums(Study(spark, source_dir).climate())


def climate_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate percentiles of each weather measure per municipality."""
    return readings.compute_weather_quantiles(Study(spark, source_dir).climate())


def station_counts_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the size of the station network per season and overall."""
    return readings.estimate_network_size(
        Study(spark, source_dir).raw.read(CLIMATE_READINGS)
    )
