"""Model inputs: tabular features, sequences, sequence summaries, cross-validation folds and samples."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.agronomy import sacks_per_hectare
from yieldloom.functions.seasons import matches_season
from yieldloom.operators import sequences
from yieldloom.operators.codes import code_column_name, with_category_codes
from yieldloom.operators.columns import get_present_columns, union_all
from yieldloom.operators.ordering import (
    assign_contiguous_fold,
    rank_within_group,
    deterministic_sample,
    with_global_row_number,
)
from yieldloom.operators.partitioning import repartition_by_size
from yieldloom.operators.scaling import (
    group_min_max,
    minmax_scale_vectors,
    store_and_scale,
)
from yieldloom.operators.statistics import pearson, value_range
from yieldloom.operators.tally import MetricsObserver
from yieldloom.operators.windows import rolling_sums
from yieldloom.plans import features
from yieldloom.plans.master import MONTH, PANEL_KEY, SEASON_KEY
from yieldloom.session import store
from yieldloom.settings import DAILY, GRAINS, MONTHLY, SEASON, Settings
from yieldloom.sources.schemas import HARVEST_METRIC_COLUMNS

log = logging.getLogger(__name__)

CATEGORIES = ("municipality", "season", "soil", "region")
TABULAR_FEATURES = (
    *features.BASE_FEATURES,
    *features.AGRONOMIC_FEATURES,
    *features.ACCUMULATED_FEATURES,
)
TABULAR_INPUTS = (*TABULAR_FEATURES, *map(code_column_name, CATEGORIES))

SEQUENCE_KEY = ("grain", *SEASON_KEY)
STEP_ORDER = {DAILY: ("obs_date",), MONTHLY: (*MONTH, "soil"), SEASON: ("soil",)}
TARGET_COLUMNS = ("season", "region", "soil", *HARVEST_METRIC_COLUMNS)
SUMMARY_FEATURES = tuple(sequences.summary_column_names(features.EXTENDED_FEATURES))

# Scaled summaries or yields with a range below this threshold are treated as constant.
MIN_VALUE_RANGE = 1e-9


def is_test(settings: Settings) -> Column:
    """Return a predicate that is true for rows in the held-out test season."""
    return F.col("season_start") == settings.test_season_start


def split_harvests(harvests: DataFrame, settings: Settings) -> DataFrame:
    """Label each harvest report as ``train`` or ``test`` in ``side``, and add that split's row count."""
    is_held_out = matches_season("season", settings.test_season_start)
    split_df = harvests.withColumn(
        "side", F.when(is_held_out, "test").otherwise("train")
    )
    split_sizes = {"train": 0, "test": 0} | dict(
        split_df.groupBy("side").count().collect()
    )
    for split_name, n_rows in split_sizes.items():
        if n_rows == 0:
            log.warning("The %s side of the split is empty", split_name)
    split_size = F.when(F.col("side") == "test", split_sizes["test"]).otherwise(
        split_sizes["train"]
    )
    return split_df.withColumn("side_rows", split_size.cast("bigint"))


def build_tabular_targets(panel: DataFrame, settings: Settings) -> DataFrame:
    """Add ``yield_exact`` and ``is_test`` to the panel and keep rows at or above the yield floor."""
    labelled_df = panel.withColumns(
        {"yield_exact": sacks_per_hectare(), "is_test": is_test(settings)}
    )
    return labelled_df.filter(F.col("yield_exact") >= settings.yield_floor)


def tabular_table(panel: DataFrame, settings: Settings) -> DataFrame:
    """Build the ``TABULAR_INPUTS`` for the tabular models, scaled and encoded within each grain."""
    floor_observer = MetricsObserver(
        panel, n_removed=F.count_if(sacks_per_hectare() < settings.yield_floor)
    )
    series_keys = ["grain", "municipality"]
    df = features.with_row_features(
        repartition_by_size(
            build_tabular_targets(floor_observer.rows, settings), *series_keys
        ),
        features.AGRONOMIC_FEATURES,
    )
    df = df.fillna(0.0, ["rain", "gdd"])
    rolling_df = rolling_sums(
        df, features.build_rolling_specs(df), series_keys, ["period_start"]
    )
    outcome_columns = ["area", "production", "yield_exact", "is_test"]
    pruned_df = rolling_df.select(
        *PANEL_KEY, "season_start", *CATEGORIES[1:], *TABULAR_FEATURES, *outcome_columns
    )
    scaled_df = store_and_scale(pruned_df, TABULAR_FEATURES, "tabular-rows")
    log.info(
        "The yield floor removed %(n_removed)d of %(n_rows)d rows",
        floor_observer.result(),
    )
    encoded_df = with_category_codes(scaled_df, CATEGORIES, per_grain=True)
    return encoded_df.select(
        *PANEL_KEY, "season_start", *TABULAR_INPUTS, *outcome_columns
    )


def fold_column_name(folds: int) -> str:
    """Return the name of the fold assignment column for the given number of folds."""
    return f"fold_of_{folds}"


def with_folds(
    train_df: DataFrame, order_by: Sequence[str], fold_counts: Sequence[int]
) -> DataFrame:
    """Add ``row_no`` within each grain and a contiguous fold assignment for each of ``fold_counts``."""
    indexed_df = with_global_row_number(train_df, ["grain", *order_by])
    grain_stats = indexed_df.groupBy("grain").agg(
        F.min("position").alias("first"), F.count("*").alias("size")
    )
    numbered_df = indexed_df.join(F.broadcast(grain_stats), "grain").withColumn(
        "row_no", F.expr("position - first + 1")
    )
    fold_columns = {
        fold_column_name(n_folds): assign_contiguous_fold(
            "row_no", F.col("size"), n_folds
        )
        for n_folds in fold_counts
    }
    return numbered_df.withColumns(fold_columns).drop("position", "first", "size")


def sample_per_grain(train_df: DataFrame, settings: Settings) -> DataFrame:
    """Draw a deterministic sample per grain for model explanations. ``train_df`` should be materialized."""
    return union_all(
        deterministic_sample(
            train_df.filter(F.col("grain") == grain),
            PANEL_KEY,
            settings.explained_rows,
            settings.seed,
        )
        for grain in GRAINS
    )


def scale_model_features(
    rows: DataFrame, grain: str, fit_where: str = "true"
) -> DataFrame:
    """Materialize a grain's feature table and scale its model features, fitting on rows that match ``fit_where``."""
    feature_names = get_present_columns(rows, features.MODEL_FEATURES)
    return store_and_scale(
        rows.withColumn("grain", F.lit(grain)), feature_names, "features", fit_where
    ).drop("grain")


def build_season_targets(
    master: DataFrame, grain: str, settings: Settings
) -> DataFrame:
    """Return the label and static attributes from the first row of each municipality-season."""
    first_rows = sequences.get_first_rows(
        master, SEASON_KEY, STEP_ORDER[grain], TARGET_COLUMNS
    )
    return first_rows.select(
        F.lit(grain).alias("grain"), "*", is_test(settings).alias("is_test")
    )


def build_season_sequences(
    stored_features: DataFrame, grain: str, settings: Settings
) -> DataFrame:
    """Build a padded sequence of scaled ``vectors`` per municipality-season, with the ``build_season_targets`` columns."""
    return build_padded_sequences(
        repartition_by_size(stored_features, *SEASON_KEY), grain, settings
    )


def build_padded_sequences(
    rows: DataFrame, grain: str, settings: Settings
) -> DataFrame:
    """Build the ``build_season_sequences`` output from a feature table, evaluating the input only once.

    Sequences are assembled before scaling, so input already partitioned by sequence needs no further shuffle.
    """
    max_steps = F.lit(settings.hybrid_encoders[grain].steps)
    feature_names = get_present_columns(rows, features.MODEL_FEATURES)
    steps_df = sequences.with_steps(rows, SEASON_KEY, STEP_ORDER[grain])
    unscaled_df = steps_df.groupBy(*SEASON_KEY).agg(
        F.max("step").alias("n_rows"),
        F.least(F.max("step"), max_steps).alias("n_steps"),
        sequences.collect_step_vectors(feature_names, max_steps).alias("vectors"),
        *sequences.first_step_aggs(TARGET_COLUMNS),
        group_min_max(feature_names),
    )
    scaled_df = minmax_scale_vectors(store(unscaled_df, "sequences"), feature_names)
    padded_df = scaled_df.withColumn(
        "vectors",
        sequences.pad_with_zeros(
            F.col("vectors"), len(feature_names), max_steps - F.col("n_steps")
        ),
    )
    return padded_df.select(
        F.lit(grain).alias("grain"), "*", is_test(settings).alias("is_test")
    )


def extended_sequences(
    extended_df: DataFrame, steps_by_grain: Mapping[str, int]
) -> DataFrame:
    """Build a sequence of scaled extended features for each grain and municipality-season.

    Each row holds the padded ``vectors``, the ``SUMMARY_FEATURES`` and the attributes of its first
    step; Spark prunes any of these columns that the caller does not use.
    """
    feature_names = features.EXTENDED_FEATURES
    static_columns = ["season", "soil", "area", "production"]
    steps_df = sequences.with_steps(extended_df, SEQUENCE_KEY, ["period_start"])
    pruned_df = steps_df.select(*SEQUENCE_KEY, "step", *static_columns, *feature_names)
    length_by_grain = F.create_map(
        *(F.lit(entry) for pair in steps_by_grain.items() for entry in pair)
    )
    scaled_df = store_and_scale(pruned_df, feature_names, "sequence-steps").withColumn(
        "length", length_by_grain[F.col("grain")]
    )
    return (
        scaled_df.filter("step <= length")
        .groupBy(*SEQUENCE_KEY, "length")
        .agg(
            F.max("step").alias("n_steps"),
            sequences.collect_padded_vectors(feature_names, F.col("length")).alias(
                "vectors"
            ),
            *sequences.padded_summary_aggs(feature_names, "length"),
            *sequences.first_step_aggs(static_columns),
        )
        .drop("length")
        .withColumn("yield_exact", sacks_per_hectare())
    )


def unpivot_summaries(summaries: DataFrame) -> DataFrame:
    """Unpivot ``extended_sequences`` output to one row per sequence and feature, with ``seq_mean`` and ``seq_max``."""
    structs_sql = ", ".join(
        f"struct('{name}' AS feature, n_steps, {name}_mean AS seq_mean, {name}_max AS seq_max)"
        for name in features.EXTENDED_FEATURES
    )
    return summaries.selectExpr(*SEQUENCE_KEY, f"inline(array({structs_sql}))")


def select_top_correlated_features(
    summaries: DataFrame, settings: Settings, top: int = 30
) -> DataFrame:
    """Select each grain's ``top`` summary features by absolute Pearson correlation with training yields."""
    is_correlation_defined = (value_range("value") >= MIN_VALUE_RANGE) & (
        value_range("yield_exact") >= MIN_VALUE_RANGE
    )
    return (
        summaries.filter(~is_test(settings))
        .unpivot(["grain", "yield_exact"], list(SUMMARY_FEATURES), "candidate", "value")
        .groupBy("grain", "candidate")
        .agg(
            F.count("*").alias("n_rows"),
            F.when(is_correlation_defined, pearson("value", "yield_exact")).alias(
                "pearson"
            ),
        )
        .filter("pearson IS NOT NULL")
        .withColumn(
            "strength_rank",
            rank_within_group(["grain"], F.round(F.abs("pearson"), 6), "candidate"),
        )
        .filter(F.col("strength_rank") <= top)
    )
