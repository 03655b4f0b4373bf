"""Streaming jobs. Each returns its output table on termination and resumes from its checkpoint on restart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.seasons import season_start
from yieldloom.jobs.refresh import with_season_bucket
from yieldloom.plans import master, prepare, run_logs, seasonal, totals
from yieldloom.plans.master import MONTH_KEY
from yieldloom.settings import DAILY
from yieldloom.sources import schemas
from yieldloom.sources.schemas import (
    HARVEST_METRIC_COLUMNS,
    MEASURE_COLUMNS,
    double_columns_ddl,
)
from yieldloom.streaming.runner import TriggerConfig, Transform, Stream
from yieldloom.study import Study

CLIMATE_SCHEMA = f"reading_id bigint, obs_date date, season_start int, municipality string, soil string, {double_columns_ddl(*MEASURE_COLUMNS)}"
NDVI_SCHEMA = "municipality string, season_start int, obs_year int, obs_month int, n_values bigint, ndvi double, bucket int"
YIELD_SCHEMA = (
    f"municipality string, season string, report_id bigint, region string, {double_columns_ddl(*HARVEST_METRIC_COLUMNS)}, "
    "n_reports bigint, season_bucket int, bucket int"
)
SEASON_SCHEMA = (
    "municipality string, season_start int, n_days int, last_day date, rain_total double, gdd_total double, "
    "heat_days int, dry_days int, bucket int"
)
DAILY_MASTER_SCHEMA = f"{master.SCHEMAS[DAILY]}, bucket int"
SCORES_SCHEMA = (
    "log_name string, model string, line_id bigint, r2 double, rmse double, bucket int"
)

SEASON_PARTITIONS = ("season_start", "bucket")

# Each write task sorts its rows by season, so limit the batch size to split a backlog across micro-batches.
APPENDED_BYTES_PER_BATCH = 256 * 1024 * 1024


def _bucket_by_municipality(stream: Stream) -> Transform:
    return stream.bucketing("municipality", stream.study.settings.municipality_buckets)


def _read_clean_climate(
    stream: Stream, bytes_per_batch: int | None = None
) -> DataFrame:
    raw_df = stream.source(schemas.CLIMATE_READINGS, bytes_per_batch)
    return prepare.clean_climate(raw_df, stream.study.settings.growing_months).select(
        *prepare.CLIMATE_COLUMNS
    )


def _read_dated_ndvi(stream: Stream) -> DataFrame:
    return master.with_ndvi_periods(
        prepare.clean_ndvi(stream.source(schemas.NDVI_READINGS))
    )


def ingest_climate(study: Study, trigger: TriggerConfig | None = None) -> DataFrame:
    """Clean incoming climate readings and append them to a table partitioned by season."""
    stream = Stream(study, "climate", CLIMATE_SCHEMA, ["season_start"], trigger)
    readings_df = _read_clean_climate(stream, APPENDED_BYTES_PER_BATCH)
    return stream.append(
        readings_df.withColumn("season_start", season_start("obs_date"))
    )


def stream_monthly_ndvi(
    study: Study, trigger: TriggerConfig | None = None
) -> DataFrame:
    """Upsert the mean NDVI for each study municipality and month."""
    stream = Stream(study, "monthly_ndvi", NDVI_SCHEMA, SEASON_PARTITIONS, trigger)
    monthly_df = master.monthly_ndvi(_read_dated_ndvi(stream))
    with_bucket = _bucket_by_municipality(stream)
    return stream.upsert(
        monthly_df,
        MONTH_KEY,
        lambda df: with_bucket(
            master.filter_study_municipalities(df, study.municipalities())
        ),
    )


def stream_yields(study: Study, trigger: TriggerConfig | None = None) -> DataFrame:
    """Upsert the latest valid harvest report for each municipality and season."""
    stream = Stream(study, "yields", YIELD_SCHEMA, ["season_bucket", "bucket"], trigger)
    with_bucket = _bucket_by_municipality(stream)
    latest_df = prepare.get_latest_harvests(
        prepare.clean_harvests(stream.source(schemas.HARVEST_REPORTS))
    )
    return stream.upsert(
        latest_df, prepare.HARVEST_KEY, lambda df: with_bucket(with_season_bucket(df))
    )


def stream_season_totals(
    study: Study, trigger: TriggerConfig | None = None
) -> DataFrame:
    """Maintain season-to-date rainfall, growing degree days and stress day counts for each study municipality."""
    stream = Stream(study, "season_to_date", SEASON_SCHEMA, SEASON_PARTITIONS, trigger)
    with_bucket = _bucket_by_municipality(stream)
    readings_df = master.assign_climate_seasons(_read_clean_climate(stream)).drop(
        "reading_id", "soil", "altitude", "rh", "wind", "rs"
    )

    def build_season_totals(state_df: DataFrame) -> DataFrame:
        return with_bucket(
            master.filter_study_municipalities(
                seasonal.compute_season_to_date(totals.compute_means(state_df)),
                study.municipalities(),
            )
        )

    return stream.fold(
        totals.from_readings(with_bucket(readings_df)),
        totals.merge_totals,
        build_season_totals,
    )


def follow_daily_master(
    study: Study, trigger: TriggerConfig | None = None
) -> DataFrame:
    """Maintain the daily master table from the climate and NDVI feeds, regardless of which arrives first.

    Both feeds run in one query so that a single writer sees every change to a month.
    """
    stream = Stream(
        study, "daily_master", DAILY_MASTER_SCHEMA, SEASON_PARTITIONS, trigger
    )
    with_bucket = _bucket_by_municipality(stream)
    climate_df = master.with_year_month(
        master.assign_climate_seasons(_read_clean_climate(stream))
    )
    ndvi_df = (
        _read_dated_ndvi(stream)
        .dropna()
        .filter(F.col("obs_month").isin(*study.settings.growing_months))
    )

    def build_master_from_state(state_df: DataFrame) -> DataFrame:
        means_df = totals.compute_means(state_df)
        daily_df = means_df.filter("ndvi IS NULL").drop(*master.MONTH)
        monthly_df = means_df.filter("ndvi IS NOT NULL")
        return with_bucket(
            master.build_daily_master(
                daily_df, monthly_df, study.harvests(), study.municipalities()
            )
        )

    readings_df = with_bucket(climate_df.unionByName(ndvi_df, allowMissingColumns=True))
    return stream.fold(
        totals.from_readings(readings_df), totals.merge_totals, build_master_from_state
    )


def stream_scores(study: Study, trigger: TriggerConfig | None = None) -> DataFrame:
    """Maintain the scores from each run log's last summary block, handling out-of-order lines."""
    stream = Stream(study, "scores", SCORES_SCHEMA, ["bucket"], trigger)
    with_bucket = stream.bucketing("log_name", study.settings.log_buckets)

    def extract_scores(state_df: DataFrame) -> DataFrame:
        return with_bucket(
            run_logs.latest_scores(run_logs.extract_last_summary_block(state_df))
        )

    lines_df = with_bucket(run_logs.classify_lines(stream.source(schemas.RUN_LOG)))
    return stream.fold(lines_df, run_logs.drop_before_last_header, extract_scores)
