"""Queries for raw data cleaning, file ingestion and CSV export."""

from pyspark.sql import DataFrame, SparkSession

from yieldloom.functions.seasons import season_label
from yieldloom.jobs import exchange, refresh, tables
from yieldloom.plans import bulletins, master
from yieldloom.sources import schemas
from yieldloom.study import Study


def ndvi_prepare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return NDVI readings for the study's municipalities, with names derived from polygon labels."""
    return tables.prepare_ndvi(Study(spark, source_dir))


def yield_prepare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid harvest reports with yield in sacks per hectare."""
    return tables.prepare_yield(Study(spark, source_dir))


def climate_prepare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return station readings with valid dates in the growing months."""
    return tables.prepare_climate(Study(spark, source_dir))


def ndvi_monthly_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return mean NDVI per study municipality and month, labeled by season."""
    study = Study(spark, source_dir)
    return master.filter_study_municipalities(
        study.ndvi_months(), study.municipalities()
    ).select(
        "municipality",
        *master.MONTH,
        "season_start",
        season_label("season_start").alias("season"),
        "n_values",
        "ndvi"
    )


def locale_climate_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the full-year climate export (semicolon-delimited, with decimal commas) into typed rows."""
    return Study(spark, source_dir).year_rows()


def harvest_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the required columns missing from each harvest bulletin."""
    return bulletins.check_headers(
        Study(spark, source_dir).raw.read(schemas.HARVEST_FILES)
    )


def harvest_csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest harvest bulletins as typed yield records, resolving columns from each file's header."""
    return exchange.ingest_bulletins(Study(spark, source_dir))


def yield_table_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initialize the yield table from harvest reports, upsert the bulletin records and return the table."""
    study = Study(spark, source_dir)
    records = bulletins.read_records(study.raw.read(schemas.HARVEST_FILES))
    refresh.initialize_yield_table(study)
    return refresh.merge_bulletins(study, records)


def ndvi_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the processed NDVI data to CSV and read it back."""
    return exchange.export_ndvi(Study(spark, source_dir))


def yield_unfiltered_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export all harvest reports and their yields to CSV and return the exported rows."""
    return exchange.export_yields(Study(spark, source_dir))


def year_export_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest full-year climate exports using each file's header, returning every line with its validation outcome."""
    return exchange.ingest_year_exports(Study(spark, source_dir))
