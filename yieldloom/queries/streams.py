"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from yieldloom.streaming import feeds
from yieldloom.study import Study


def stream_climate_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append readings to the processed climate table with exactly-once semantics."""
    return feeds.ingest_climate(Study(spark, source_dir))


def stream_ndvi_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally update monthly NDVI for the study's municipalities."""
    return feeds.stream_monthly_ndvi(Study(spark, source_dir)).drop("season_start")


def stream_yield_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the latest valid harvest record for each municipality and season."""
    return feeds.stream_yields(Study(spark, source_dir)).drop("season_bucket")


def stream_season_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally update season-to-date rainfall, degree days and stress days."""
    return feeds.stream_season_totals(Study(spark, source_dir))


def stream_daily_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally update the daily master from the climate and NDVI streams."""
    return feeds.follow_daily_master(Study(spark, source_dir))


def stream_log_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track the latest model scores in each run log as new lines are appended."""
    return feeds.stream_scores(Study(spark, source_dir))
