"""Jobs that ingest source CSV files and export tables as CSV."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.seasons import parse_iso_date
from yieldloom.jobs.tables import clean_study_ndvi
from yieldloom.operators.partitioning import repartition_if_small
from yieldloom.plans import bulletins, master, prepare, year_exports
from yieldloom.session import map_concurrently, materialize, store
from yieldloom.sources import csv_files, schemas
from yieldloom.sources.store import Table
from yieldloom.sources.text_files import read_lines
from yieldloom.study import YEAR_ROWS, Study

log = logging.getLogger(__name__)

BULLETIN_RECORDS = Table("processed", "bulletin_records")
REJECTED_BULLETINS = Table("processed", "rejected_bulletins")
REJECTED_YEAR_EXPORTS = Table("processed", "rejected_year_exports")
NDVI_EXPORT = Table("exports", "ndvi")
YIELD_EXPORT = Table("exports", "yields")


def import_raw_csv(
    study: Study, path: str, layout: csv_files.CsvLayout, separator: str = ","
) -> DataFrame:
    """Load source CSV files into one of the study's raw tables, which must not exist yet."""
    csv_files.read_source_csv(study.spark, path, layout, separator).write.parquet(
        study.raw.path(layout.table)
    )
    return study.raw.read(layout.table)


def import_lines(study: Study, path: str, table: str) -> DataFrame:
    """Load text files into the raw table for run logs or full-year climate lines."""
    lines = read_lines(study.spark, path)
    if table == schemas.RUN_LOG:
        lines = lines.withColumnRenamed("file_name", "log_name")
    lines.write.parquet(study.raw.path(table))
    return study.raw.read(table)


def ingest_bulletins(study: Study) -> DataFrame:
    """Parse the harvest bulletins, and write the typed records and the rejected file list to separate tables."""
    raw_files = study.raw.read(schemas.HARVEST_FILES)
    outputs = {
        BULLETIN_RECORDS: bulletins.read_records(raw_files),
        REJECTED_BULLETINS: bulletins.check_headers(raw_files)
        .filter("NOT accepted")
        .drop("accepted"),
    }
    records, rejected = map_concurrently(
        study.spark, lambda table: study.store.write(table, outputs[table]), outputs
    )
    rejection_counts = rejected.groupBy("missing_columns").agg(
        F.count("*"), F.min("file_name")
    )
    for missing_columns, n_files, example in sorted(rejection_counts.collect()):
        log.warning(
            "Rejected %d harvest files that lack %s, such as %s",
            n_files,
            missing_columns,
            example,
        )
    return records


def ingest_year_exports(study: Study) -> DataFrame:
    """Parse the full-year climate exports using their headers, and return every line with its ``outcome``.

    Accepted lines are written for the water balance. Files with no accepted lines are listed in a separate table.
    """
    lines = study.raw.read(schemas.CLIMATE_YEAR_LINES)
    layouts = materialize(year_exports.infer_file_layouts(lines))
    records = store(
        year_exports.read_records(repartition_if_small(lines, "line_id"), layouts),
        "year-records",
    )
    accepted = records.filter("outcome = 'kept'")
    study.store.write(YEAR_ROWS, accepted.select("line_id", *year_exports.HEADERS))
    rejected_layouts = layouts.join(
        accepted.select("file_name").distinct(), "file_name", "left_anti"
    )
    rejected = study.store.write(
        REJECTED_YEAR_EXPORTS, rejected_layouts.select("file_name", "missing_columns")
    )
    rejection_counts = rejected.groupBy("missing_columns").agg(
        F.count("*"), F.min("file_name")
    )
    for missing_columns, n_files, example in sorted(rejection_counts.collect()):
        reason = (
            f"lack {missing_columns}" if missing_columns else "hold no valid record"
        )
        log.warning(
            "No line survives of %d climate exports that %s, such as %s",
            n_files,
            reason,
            example,
        )
    return records


def export_ndvi(study: Study) -> DataFrame:
    """Export the cleaned NDVI readings as CSV with four decimals, and read them back with typed columns."""
    study.store.write_csv(
        NDVI_EXPORT,
        clean_study_ndvi(study.raw.read(schemas.NDVI_READINGS), study),
        prepare.NDVI_DECIMALS,
    )
    schema = "obs_date string, ndvi string, municipality string"
    return csv_files.read_csv(
        study.spark, study.store.path(NDVI_EXPORT), schema
    ).select(
        parse_iso_date("obs_date").alias("obs_date"),
        F.col("ndvi").alias("ndvi_text"),
        F.col("ndvi").cast("double"),
        "municipality",
    )


def export_yields(study: Study) -> DataFrame:
    """Export all harvest reports, including invalid ones, as CSV with yield in place of area and production."""
    reports = study.raw.read(schemas.HARVEST_REPORTS, required=["area", "production"])
    yields = prepare.parse_harvest_figures(reports).drop("area", "production")
    study.store.write_csv(YIELD_EXPORT, yields)
    return yields


def export_table(study: Study, table: Table) -> str:
    """Export a stored table as CSV sorted by the panel keys, and return the output directory."""
    export = Table("exports", table.name)
    study.store.write_csv(export, master.sort_by_panel_keys(study.store.read(table)))
    return study.store.path(export)
