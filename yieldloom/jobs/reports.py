"""Reports written to the results directory: correlation matrices and model scores parsed from run logs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.jobs.tables import FEATURES
from yieldloom.operators.columns import get_present_columns
from yieldloom.operators.statistics import correlation_matrix
from yieldloom.operators.tally import MetricsObserver
from yieldloom.plans import features, run_logs
from yieldloom.session import map_concurrently, materialize
from yieldloom.settings import GRAINS, MONTHLY
from yieldloom.sources.store import result
from yieldloom.study import Study

log = logging.getLogger(__name__)

RESULTS_REPORT = result("results_report")
MONTHLY_VARIABLES = (
    "yield_sc_ha",
    *features.BASE_FEATURES,
    *features.AGRONOMIC_FEATURES,
    *features.LAG_FEATURES,
)

# Axis labels of the correlation matrices; other variables keep their column names.
DISPLAY_NAMES = {
    "yield_sc_ha": "Yield (sc/ha)",
    "yield_exact": "Yield (sc/ha)",
    "tmax": "Max. temperature (°C)",
    "tmin": "Min. temperature (°C)",
    "tmed": "Mean temperature (°C)",
    "rh": "Relative humidity (%)",
    "wind": "Wind (m/s)",
    "rs": "Solar radiation (MJ/m²d)",
    "rain": "Rain (mm)",
    "ndvi": "NDVI",
    "gdd": "Growing degree days",
    "vpd": "Vapour-pressure deficit (kPa)",
    "prev_rain_total": "Rain of previous season (mm)",
    "prev_ndvi_mean": "NDVI of previous season",
}


def correlate_monthly_features(study: Study) -> DataFrame:
    """Write the correlation matrix of yield and the main features in the stored monthly feature table."""
    monthly = study.store.read(FEATURES[MONTHLY])
    variables = get_present_columns(monthly, MONTHLY_VARIABLES)
    correlations = materialize(correlation_matrix(monthly, variables))
    _publish_matrix(study, "monthly_correlation", correlations, variables)
    return correlations


def correlate_synergies(study: Study) -> DataFrame:
    """Write one correlation matrix of the synergy features for each grain."""
    synergies = features.build_synergy_features(study.panel(features.BASE_FEATURES))
    correlations = materialize(
        correlation_matrix(synergies, features.SYNERGY_FEATURES, GRAINS)
    )

    def publish(grain: str) -> None:
        grain_correlations = correlations.filter(F.col("grain") == grain)
        _publish_matrix(
            study,
            f"synergy_correlation_{grain}",
            grain_correlations,
            features.SYNERGY_FEATURES,
        )

    map_concurrently(study.spark, publish, GRAINS)
    return correlations


def _publish_matrix(
    study: Study, name: str, correlations: DataFrame, variables: Sequence[str]
) -> None:
    """Pivot materialized correlations into a square matrix and write it as a single CSV file for a heatmap.

    The input has one row per variable pair regardless of the data volume, so a single partition is enough.
    """
    labels = [DISPLAY_NAMES.get(variable, variable) for variable in variables]
    position = F.array_position(F.lit(list(variables)), F.col("feature_x")).cast("int")
    matrix = (
        correlations.coalesce(1)
        .groupBy(position.alias("place"))
        .pivot("feature_y", list(variables))
        .agg(F.first("pearson"))
        .orderBy("place")
        .withColumn("place", F.try_element_at(F.lit(labels), "place"))
    )
    study.store.write_csv(result(name), matrix.toDF("variable", *labels))


def get_latest_scores(lines: DataFrame) -> DataFrame:
    """Return each model's scores from the last summary block of each log, and warn about unparseable lines."""
    error_location = F.when(
        ~F.col("readable"), F.format_string("line %d of %s", "line_id", "log_name")
    )
    observer = MetricsObserver(
        run_logs.extract_last_summary_block(run_logs.classify_lines(lines)),
        n_bad=F.count(error_location),
        example=F.min(error_location),
    )
    summary_lines = materialize(observer.rows)
    metrics = observer.result()
    if metrics["n_bad"]:
        log.warning(
            "%(n_bad)d of %(n_rows)d result lines cannot be parsed, such as %(example)s",
            metrics,
        )
    return run_logs.latest_scores(summary_lines)


def write_results_report(study: Study, lines: DataFrame) -> DataFrame:
    """Write a text report of the results in the given log lines, and return the report rows."""
    placeholder_log = F.when(F.col("is_placeholder"), F.col("log_name"))
    report_rows = run_logs.build_report_rows(lines, get_latest_scores(lines))
    observer = MetricsObserver(
        report_rows, n_zeros=F.count(placeholder_log), example=F.min(placeholder_log)
    )
    report = materialize(observer.rows)
    study.store.write_text(RESULTS_REPORT, run_logs.format_report_lines(report))
    metrics = observer.result()
    if metrics["n_zeros"]:
        n_logs = metrics["n_zeros"] // len(run_logs.HYBRID_MODEL_NAMES)
        log.warning(
            "%d logs hold no results and get placeholders, such as %s",
            n_logs,
            metrics["example"],
        )
    return report
