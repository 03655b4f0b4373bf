"""Queries that build the input tables for model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.operators import codes
from yieldloom.operators.columns import get_present_columns, union_all
from yieldloom.plans import features, master, model_inputs
from yieldloom.plans.master import PANEL_KEY
from yieldloom.session import map_concurrently, store
from yieldloom.settings import DAILY, GRAINS, MONTHLY
from yieldloom.study import Study


def season_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign harvest reports to the training or test set."""
    study = Study(spark, source_dir)
    harvests = study.harvests().select(
        "report_id", "municipality", "season", "yield_sc_ha"
    )
    return model_inputs.split_harvests(harvests, study.settings)


def category_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build ordinal encodings for the municipalities, seasons, soils and regions in the daily master."""
    return codes.build_category_codes(
        Study(spark, source_dir).daily(), model_inputs.CATEGORIES
    )


def tabular_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the scaled and encoded input for the tabular models at every grain."""
    return Study(spark, source_dir).tabular_table()


def cv_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign tabular training rows to contiguous folds for 3-fold and 5-fold cross-validation."""
    keys = _build_training_targets(Study(spark, source_dir)).select(*PANEL_KEY)
    return model_inputs.with_folds(keys, ["municipality", "period_start"], [3, 5])


def training_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a deterministic sample of each grain's training rows for model explainability."""
    study = Study(spark, source_dir)
    training = _build_training_targets(study).select(
        *PANEL_KEY, "season_start", "yield_exact"
    )
    return model_inputs.sample_per_grain(training, study.settings)


def minmax_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Min-max scale the daily model features to [0, 1], fitting on all rows."""
    daily = features.build_model_features(Study(spark, source_dir).daily())
    features_df = daily.select(
        "municipality", "obs_date", "season_start", *features.MODEL_FEATURES
    )
    return model_inputs.scale_model_features(features_df, DAILY)


def minmax_scale_train_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Min-max scale the monthly model features, fitting only on training seasons to avoid data leakage."""
    study = Study(spark, source_dir)
    monthly = features.build_model_features(master.master(study.daily(), MONTHLY))
    id_columns = [
        "municipality",
        *master.MONTH,
        "soil",
        model_inputs.is_test(study.settings).alias("is_test"),
    ]
    features_df = monthly.select(
        *id_columns, *get_present_columns(monthly, features.MODEL_FEATURES)
    )
    return model_inputs.scale_model_features(
        features_df, MONTHLY, fit_where="NOT is_test"
    )


def padded_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a fixed-length sequence of scaled feature vectors per municipality and season at every grain."""
    study = Study(spark, source_dir)
    daily = store(study.daily(), "days")

    def build_sequences(grain: str) -> DataFrame:
        features_df = features.build_model_features(master.master(daily, grain))
        return model_inputs.build_padded_sequences(features_df, grain, study.settings)

    sequences = union_all(map_concurrently(spark, build_sequences, GRAINS))
    return sequences.select(*model_inputs.SEQUENCE_KEY, "n_rows", "n_steps", "vectors")


def season_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the target yield and static attributes from the first row of each sequence."""
    study = Study(spark, source_dir)
    daily = store(study.daily().drop(*master.ROLLUP_MEASURES), "days")
    return union_all(
        model_inputs.build_season_targets(
            master.master(daily, grain), grain, study.settings
        )
        for grain in GRAINS
    )


def sequence_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean and maximum of every scaled extended feature for each padded sequence."""
    return model_inputs.unpivot_summaries(Study(spark, source_dir).extended_sequences())


def top_yield_correlates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the 30 sequence summary features most strongly correlated with yield for each grain."""
    study = Study(spark, source_dir)
    return model_inputs.select_top_correlated_features(
        study.extended_sequences(), study.settings
    )


def _build_training_targets(study: Study) -> DataFrame:
    return model_inputs.build_tabular_targets(
        study.panel(measures=()), study.settings
    ).filter("NOT is_test")
