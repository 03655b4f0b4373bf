"""Pre-harvest yield forecasting with a model that is trained once and saved."""

import json
import logging

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.agronomy import sacks_per_hectare
from yieldloom.models.examples import Examples
from yieldloom.models.forest import fit_forest, with_forest_prediction
from yieldloom.operators.codes import (
    build_category_codes,
    code_column_name,
    apply_category_codes,
)
from yieldloom.plans import features, master
from yieldloom.plans.master import SEASON_KEY
from yieldloom.plans.model_inputs import is_test
from yieldloom.session import materialize
from yieldloom.sources import files
from yieldloom.sources.store import result
from yieldloom.study import Study

log = logging.getLogger(__name__)

FORECASTS = result("preharvest_forecast")
FORECAST_SCHEMA = "municipality string, season_start int, n_days int, n_train bigint, yield_sc_ha double, predicted_sc_ha double"

CATEGORIES = ("municipality", "soil")
NUMERIC_FEATURES = (*features.BASE_FEATURES, *features.AGRONOMIC_FEATURES)


def build_season_examples(study: Study) -> DataFrame:
    """Materialize one row per municipality and season with climate and NDVI data, including unharvested seasons."""
    seasons = master.build_seasons_with_day_counts(study.daily(needs_harvest=False))
    examples = features.with_row_features(seasons, features.AGRONOMIC_FEATURES).fillna(
        0.0, list(NUMERIC_FEATURES)
    )
    return materialize(examples.withColumn("yield_exact", sacks_per_hectare()))


def train(study: Study, seasons: DataFrame | None = None) -> bool:
    """Train and save a random forest on harvested seasons, excluding the holdout; return False if there are none.

    Each model is saved to its own directory, and the current-model pointer is updated only after the write completes.
    """
    settings = study.settings
    seasons = seasons or build_season_examples(study)
    train_seasons = seasons.filter(
        ~is_test(settings) & (F.col("yield_exact") >= settings.yield_floor)
    )
    if train_seasons.isEmpty():
        log.warning("No pre-harvest model: there is no harvested season to train on")
        return False
    model_name = files.generate_unique_name("model")
    model_dir = f"{_models_folder(study)}/{model_name}"
    build_category_codes(train_seasons, CATEGORIES).write.parquet(f"{model_dir}/codes")
    encoded = apply_category_codes(
        train_seasons, study.spark.read.parquet(f"{model_dir}/codes"), CATEGORIES
    )
    examples = Examples(
        encoded,
        (*map(code_column_name, CATEGORIES), *NUMERIC_FEATURES),
        "yield_exact",
        SEASON_KEY,
    )
    fit_forest(examples, settings.tabular_forest, settings.seed).save(
        f"{model_dir}/forest"
    )
    metadata = {
        "name": model_name,
        "inputs": examples.inputs,
        "categories": CATEGORIES,
        "n_train": examples.size,
    }
    files.write_text(
        study.spark, _current_model_pointer_path(study), json.dumps(metadata)
    )
    log.info("Stored a forest of %d seasons in %s", examples.size, model_dir)
    return True


def forecast(study: Study, seasons: DataFrame | None = None) -> DataFrame:
    """Write the saved model's yield predictions for the holdout season and all unharvested seasons."""
    metadata = json.loads(
        files.read_text(
            study.spark,
            files.require_path(study.spark, _current_model_pointer_path(study)),
        )
    )
    model_dir = f"{_models_folder(study)}/{metadata['name']}"
    forecast_seasons = (seasons or build_season_examples(study)).filter(
        is_test(study.settings) | F.isnull("area")
    )
    encoded = apply_category_codes(
        forecast_seasons,
        study.spark.read.parquet(f"{model_dir}/codes"),
        metadata["categories"],
    )
    forest = RandomForestRegressionModel.load(f"{model_dir}/forest")
    predictions = with_forest_prediction(
        encoded, "predicted_sc_ha", forest, tuple(metadata["inputs"])
    )
    n_train = F.lit(metadata["n_train"]).cast("long").alias("n_train")
    forecasts = predictions.select(
        *SEASON_KEY, "n_days", n_train, "yield_sc_ha", "predicted_sc_ha"
    )
    return study.store.write(FORECASTS, forecasts)


def train_and_forecast(study: Study) -> DataFrame:
    """Train a model and run the forecast; write an empty table if there is no training data."""
    seasons = build_season_examples(study)
    if train(study, seasons):
        return forecast(study, seasons)
    return study.store.write(
        FORECASTS, study.spark.createDataFrame([], FORECAST_SCHEMA)
    )


def _models_folder(study: Study) -> str:
    return f"{study.store.folder}/models/preharvest"


def _current_model_pointer_path(study: Study) -> str:
    return f"{_models_folder(study)}/current.json"
