"""Clean the raw NDVI, climate and harvest feeds. Every function supports both batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.functions import ColumnOrName, as_non_nullable
from yieldloom.functions.agronomy import reported_yield
from yieldloom.functions.numbers import finite_or_null, to_number
from yieldloom.functions.seasons import parse_iso_date
from yieldloom.functions.text import extract_or_keep, strip, underscores_to_spaces
from yieldloom.operators.columns import get_present_columns
from yieldloom.sources.schemas import (
    HARVEST_METRIC_COLUMNS,
    MEASURE_COLUMNS,
    double_columns_ddl,
)

# Captures the municipality in a polygon label such as "..._unida_Campo_Alto_1_3".
# The (?d) flag makes the dot match any character except a line feed.
LAYER_PATTERN = r"(?d)unida_(.+?)_\d+_\d+"

NDVI_DECIMALS = 4
ALL_MONTHS = tuple(range(1, 13))

CLIMATE_COLUMNS = ("reading_id", "obs_date", "municipality", "soil", *MEASURE_COLUMNS)
CLIMATE_SCHEMA = f"reading_id bigint, obs_date date, municipality string, soil string, {double_columns_ddl(*MEASURE_COLUMNS)}"
HARVEST_KEY = ("municipality", "season")


def extract_layer_municipality(layer: ColumnOrName = "layer") -> Column:
    """Extract the municipality from a polygon label, falling back to the whole label if the pattern does not match."""
    return strip(underscores_to_spaces(extract_or_keep(layer, LAYER_PATTERN)))


def clean_ndvi(readings: DataFrame) -> DataFrame:
    """Drop readings with a null ``layer``, extract the municipality and round NDVI to four decimals."""
    return readings.filter("layer IS NOT NULL").select(
        "obs_date",
        F.bround(finite_or_null("ndvi"), NDVI_DECIMALS).alias("ndvi"),
        extract_layer_municipality(as_non_nullable("layer", "''")).alias(
            "municipality"
        ),
    )


def filter_valid_dates(
    readings: DataFrame, months: Sequence[int] = ALL_MONTHS
) -> DataFrame:
    """Keep readings whose ``obs_date`` is a valid date in one of ``months``, and cast that column to a date."""
    valid_df = readings.filter(F.month(parse_iso_date("obs_date")).isin(*months))
    return valid_df.withColumn(
        "obs_date",
        as_non_nullable(F.expr("try_cast(obs_date AS DATE)"), "DATE '1970-01-01'"),
    )


def with_finite_measures(readings: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the measure columns with null."""
    return readings.withColumns(
        {
            name: finite_or_null(name)
            for name in get_present_columns(readings, MEASURE_COLUMNS)
        }
    )


def clean_climate(readings: DataFrame, growing_months: Sequence[int]) -> DataFrame:
    """Filter station readings to valid dates in the growing months, keeping all columns.

    ``obs_date`` is cast to a date, and non-finite measures are replaced with null.
    """
    return with_finite_measures(filter_valid_dates(readings, growing_months))


def named_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a null municipality and trim the municipality name."""
    valid_df = readings.filter("municipality IS NOT NULL")
    return valid_df.withColumn(
        "municipality", strip(as_non_nullable("municipality", "''"))
    )


def parse_harvest_figures(reports: DataFrame) -> DataFrame:
    """Parse ``area`` and ``production`` as numbers and derive ``yield_sc_ha``. Unparseable values become null."""
    parsed_df = reports.withColumns(
        {"area": to_number("area"), "production": to_number("production")}
    )
    return parsed_df.withColumn("yield_sc_ha", reported_yield())


def clean_harvests(
    reports: DataFrame, id_columns: Sequence[str] = ("report_id",)
) -> DataFrame:
    """Keep harvest records with a non-null production and a positive area. Duplicates and revisions are retained."""
    valid_df = parse_harvest_figures(reports).filter(
        "area > 0 AND production IS NOT NULL"
    )
    return valid_df.select(
        *id_columns,
        strip("municipality").alias("municipality"),
        "season",
        "region",
        *HARVEST_METRIC_COLUMNS,
    )


def get_latest_harvests(
    harvests: DataFrame, id_columns: Sequence[str] = ("report_id",)
) -> DataFrame:
    """Return the latest record by ``id_columns`` per municipality and season, with the record count in ``n_reports``."""
    latest_record = F.max_by(
        F.struct(*id_columns, "region", *HARVEST_METRIC_COLUMNS), F.struct(*id_columns)
    )
    return (
        harvests.dropna(subset=list(HARVEST_KEY))
        .groupBy(*HARVEST_KEY)
        .agg(latest_record.alias("newest"), F.count("*").alias("n_reports"))
        .select(*HARVEST_KEY, "newest.*", "n_reports")
    )
