"""Incremental updates of stored tables from late-arriving readings and new bulletins.

Both merges are idempotent and safe to rerun after an interruption.
"""

from datetime import datetime
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.operators.joins import Lookup
from yieldloom.plans import master, prepare
from yieldloom.plans.bulletins import RECORD_ID
from yieldloom.plans.master import MONTH, MONTH_KEY
from yieldloom.plans.prepare import HARVEST_KEY
from yieldloom.session import materialize
from yieldloom.settings import MONTHLY
from yieldloom.sources import schemas
from yieldloom.sources.merge import PartitionedTable
from yieldloom.sources.schemas import HARVEST_METRIC_COLUMNS, double_columns_ddl
from yieldloom.study import Study

YIELD_TABLE_SCHEMA = (
    f"municipality string, season string, region string, {double_columns_ddl(*HARVEST_METRIC_COLUMNS)}, "
    "report_id bigint, file_id bigint, record_no int, season_bucket int"
)

# Reported season labels are free text and unsafe as partition directory names, so they are hashed into buckets.
SEASON_BUCKETS = 16

# Maximum number of date ranges a refresh scans. The ranges skip the largest gaps between affected months.
DATE_RANGES = 16


def with_season_bucket(harvests: DataFrame) -> DataFrame:
    """Add ``season_bucket``, the partition column of the yield table."""
    return harvests.withColumn(
        "season_bucket", F.pmod(F.hash("season"), F.lit(SEASON_BUCKETS))
    )


def monthly_master_table(study: Study) -> PartitionedTable:
    """Return the incrementally updated monthly master table, partitioned by season."""
    path = f"{study.store.folder}/current/monthly_master"
    return PartitionedTable(study.spark, path, master.SCHEMAS[MONTHLY], "season_start")


def initialize_monthly_master(study: Study, received_before: datetime) -> DataFrame:
    """Create the monthly master table from the readings that arrived before ``received_before``."""
    table = monthly_master_table(study)
    table.create(
        _build_monthly_master(
            study, *_load_clean_readings(study, F.col("received_at") < received_before)
        )
    )
    return table.read()


def refresh_monthly_master(study: Study, received_since: datetime) -> DataFrame:
    """Recompute the months with new readings since ``received_since``, and merge them into the stored table.

    Each affected month is replaced in full, because a late reading can change the soil it is grouped by.
    """
    late_climate, late_ndvi = _load_clean_readings(
        study, F.col("received_at") >= received_since
    )
    late_months = (
        late_climate.select(*MONTH_KEY).union(late_ndvi.select(*MONTH_KEY)).distinct()
    )
    late_growing_months = late_months.filter(
        F.col("obs_month").isin(*study.settings.growing_months)
    )
    affected_months = Lookup(
        master.filter_study_municipalities(late_growing_months, study.municipalities())
    )
    table = monthly_master_table(study)
    table.replace(
        affected_months.rows,
        _build_monthly_master(study, *load_readings_for_months(study, affected_months)),
    )
    return table.read()


def load_readings_for_months(study: Study, months: Lookup) -> list[DataFrame]:
    """Load the cleaned climate and NDVI readings for the given municipality-month keys.

    Valid dates sort lexicographically, so range filters on the raw strings are pushed down to the scans
    and out-of-range rows are never parsed.
    """
    month_indices = sorted(
        12 * year + month - 1
        for year, month in months.rows.select(*MONTH).distinct().collect()
    )
    gaps = sorted(pairwise(month_indices), key=lambda gap: gap[0] - gap[1])[
        : DATE_RANGES - 1
    ]
    bounds = sorted(
        [
            *month_indices[:1],
            *month_indices[-1:],
            *(end for gap in gaps if gap[1] - gap[0] > 1 for end in gap),
        ]
    )
    prefixes = [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in bounds]
    ranges = (
        F.col("obs_date").between(f"{first}-01", f"{last}-31")
        for first, last in zip(prefixes[::2], prefixes[1::2])
    )
    in_range = reduce(or_, ranges, F.lit(False))
    return [
        months.join(readings, MONTH_KEY, "left_semi")
        for readings in _load_clean_readings(study, in_range)
    ]


def _load_clean_readings(
    study: Study, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Load and clean the climate and NDVI readings matching ``condition``; both include the ``MONTH_KEY`` columns."""
    raw_climate = study.raw.read(schemas.CLIMATE_READINGS).filter(condition)
    climate = master.assign_climate_seasons(
        prepare.clean_climate(raw_climate, study.settings.growing_months)
    )
    ndvi = prepare.clean_ndvi(study.raw.read(schemas.NDVI_READINGS).filter(condition))
    return master.with_year_month(climate), master.with_ndvi_periods(ndvi)


def _build_monthly_master(
    study: Study, climate: DataFrame, ndvi: DataFrame
) -> DataFrame:
    daily = master.daily_master(
        climate, master.monthly_ndvi(ndvi), study.harvests(), study.municipalities()
    )
    return master.master(daily, MONTHLY)


def yield_table(study: Study) -> PartitionedTable:
    """Return the table of latest harvest metrics per municipality and season, with source report and bulletin IDs."""
    return PartitionedTable(
        study.spark,
        f"{study.store.folder}/current/yields",
        YIELD_TABLE_SCHEMA,
        "season_bucket",
    )


def initialize_yield_table(study: Study) -> None:
    """Create the yield table from the latest valid harvest report for each municipality and season."""
    latest_harvests = prepare.get_latest_harvests(study.harvests())
    yield_table(study).create(
        with_season_bucket(latest_harvests).selectExpr(
            "*", "bigint(NULL) AS file_id", "int(NULL) AS record_no"
        )
    )


def merge_bulletins(study: Study, records: DataFrame) -> DataFrame:
    """Upsert typed bulletin records into the yield table, and return it with each key's ``outcome``.

    Each row stores the ID of its source record, so the result does not depend on batching or merge order.
    """
    changes = materialize(
        with_season_bucket(prepare.get_latest_harvests(records, RECORD_ID))
    )
    latest_record = F.max_by(
        F.struct(*RECORD_ID, "region", *HARVEST_METRIC_COLUMNS), F.struct(*RECORD_ID)
    )

    def upsert(existing: DataFrame) -> DataFrame:
        return (
            existing.unionByName(changes, allowMissingColumns=True)
            .groupBy("season_bucket", *HARVEST_KEY)
            .agg(F.max("report_id").alias("report_id"), latest_record.alias("newest"))
            .select("*", "newest.*")
        )

    table = yield_table(study)
    table.merge(table.partitions_of(changes), upsert)
    outcome = (
        F.when(F.isnull("file_id"), "kept")
        .when(F.isnull("report_id"), "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        *HARVEST_KEY, "region", *HARVEST_METRIC_COLUMNS, outcome.alias("outcome")
    )
