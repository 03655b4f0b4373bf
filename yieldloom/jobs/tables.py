"""The nine tables of a study, and the jobs that build each one from the previous stage's stored tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.operators.columns import find_empty_columns
from yieldloom.operators.joins import lookup_join
from yieldloom.operators.partitioning import repartition_if_small
from yieldloom.operators.tally import MetricsObserver
from yieldloom.plans import features, master, prepare, quality
from yieldloom.session import map_concurrently, run_concurrently
from yieldloom.settings import DAILY, GRAINS
from yieldloom.sources import schemas
from yieldloom.sources.store import Table
from yieldloom.study import Study

log = logging.getLogger(__name__)

NDVI = Table("processed", "ndvi_prepare")
YIELD = Table("processed", "yield_prepare")
CLIMATE = Table("processed", "climate_prepare")
MASTER = {grain: Table("master", f"{grain}_master") for grain in GRAINS}
FEATURES = {grain: Table("features", f"{grain}_features") for grain in GRAINS}


def clean_study_ndvi(raw_ndvi: DataFrame, study: Study) -> DataFrame:
    """Clean the NDVI readings and filter them to the study's municipalities."""
    study_ndvi = lookup_join(
        prepare.clean_ndvi(raw_ndvi),
        study.municipalities(),
        ["municipality"],
        "left_semi",
    )
    return study_ndvi.select("obs_date", "ndvi", "municipality")


def prepare_ndvi(study: Study) -> DataFrame:
    """Write the NDVI readings for the study's municipalities, with normalized municipality names."""
    input_observer = MetricsObserver(study.raw.read(schemas.NDVI_READINGS))
    output_observer = MetricsObserver(clean_study_ndvi(input_observer.rows, study))
    ndvi = study.store.write(NDVI, output_observer.rows)
    n_written = output_observer.result()["n_rows"]
    log.info(
        "Vegetation index: %d rows read, %d kept",
        input_observer.result()["n_rows"],
        n_written,
    )
    if n_written == 0:
        log.warning("No vegetation reading belongs to a municipality under study")
    return ndvi


def prepare_yield(study: Study) -> DataFrame:
    """Write the valid harvest reports with their yields."""
    input_observer = MetricsObserver(study.raw.read(schemas.HARVEST_REPORTS))
    output_observer = MetricsObserver(
        prepare.clean_harvests(input_observer.rows),
        mean_yield=F.round(F.avg("yield_sc_ha"), 2),
    )
    harvests = study.store.write(YIELD, output_observer.rows)
    log.info(
        "Harvest reports: %(n_read)d rows read, %(n_rows)d kept, mean yield %(mean_yield)s sc/ha",
        {"n_read": input_observer.result()["n_rows"], **output_observer.result()},
    )
    return harvests


def prepare_climate(study: Study) -> DataFrame:
    """Write the climate readings for the growing months, dropping location columns and entirely empty columns."""
    raw = study.raw.read(schemas.CLIMATE_READINGS).drop(*schemas.LOCATION_COLUMNS)
    # Always keep reading_id: with no source rows every column is empty, and a table needs at least one column.
    empty_columns = [name for name in find_empty_columns(raw) if name != "reading_id"]
    input_observer = MetricsObserver(repartition_if_small(raw, "obs_date"))
    output_observer = MetricsObserver(
        prepare.clean_climate(input_observer.rows, study.settings.growing_months).drop(
            *empty_columns
        )
    )
    study.store.write(CLIMATE, output_observer.rows)
    log.info(
        "Climate: %d rows read, %d kept, empty columns left out: %s",
        input_observer.result()["n_rows"],
        output_observer.result()["n_rows"],
        ", ".join(empty_columns) or "none",
    )
    return read_processed_climate(study)


def read_processed_climate(study: Study) -> DataFrame:
    """Read the processed climate table with its full schema; columns dropped as empty are read as null."""
    return study.store.read(CLIMATE, prepare.CLIMATE_SCHEMA)


def build_daily_master(study: Study) -> DataFrame:
    """Join the three processed tables into the daily master."""
    climate = read_processed_climate(study)
    ndvi = study.store.read(NDVI)
    harvests = study.store.read(YIELD)
    municipalities = study.municipalities()
    monthly_ndvi = master.monthly_ndvi(master.with_ndvi_periods(ndvi))
    observer = MetricsObserver(
        master.daily_master(
            master.assign_climate_seasons(climate),
            monthly_ndvi,
            harvests,
            municipalities,
        )
    )
    sources = {"climate": climate, "vegetation": ndvi, "harvest": harvests}
    daily, counts = run_concurrently(
        study.spark,
        lambda: study.store.write(MASTER[DAILY], observer.rows),
        lambda: quality.rows_in_study(sources, municipalities).collect(),
    )
    counts_by_source = dict.fromkeys(sources, 0) | dict(counts)
    log.info(
        "Daily master: rows in the study %s, %d rows written",
        counts_by_source,
        observer.result()["n_rows"],
    )
    return daily


def roll_up_master(study: Study, grain: str) -> DataFrame:
    """Roll up the stored daily master to the monthly or seasonal grain."""
    return study.store.write(
        MASTER[grain], master.master(study.store.read(MASTER[DAILY]), grain)
    )


def build_master_from_sources(study: Study, grain: str) -> DataFrame:
    """Write one master table directly from the raw sources, skipping the intermediate tables."""
    return study.store.write(
        MASTER[grain], master.master(study.daily(needs_order=grain == DAILY), grain)
    )


def build_narrow_master(study: Study, grain: str) -> DataFrame:
    """Write a rollup with exactly one row per municipality and period."""
    return study.store.write(
        Table("master", f"{grain}_master_narrow"),
        master.narrow_master(study.daily(), grain),
    )


def build_features(study: Study, grain: str) -> DataFrame:
    """Build and write the feature table for a grain from its stored master table."""
    return study.store.write(
        FEATURES[grain], features.build_model_features(study.store.read(MASTER[grain]))
    )


def build_features_from_sources(study: Study, grain: str) -> DataFrame:
    """Write the master table for a grain directly from the raw sources, then build its feature table."""
    build_master_from_sources(study, grain)
    return build_features(study, grain)


def build_all_features_from_sources(study: Study) -> None:
    """Write the daily master directly from the raw sources, then derive the feature table for every grain."""

    def build_grain(grain: str) -> None:
        if grain != DAILY:
            roll_up_master(study, grain)
        build_features(study, grain)

    build_master_from_sources(study, DAILY)
    map_concurrently(study.spark, build_grain, GRAINS)
