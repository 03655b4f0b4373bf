"""Tests for forecasting unharvested seasons with a saved model."""

import logging

import pytest

from tests import samples
from yieldloom.jobs import preharvest
from yieldloom.settings import ForestSettings, Settings
from yieldloom.sources.files import MissingInputError
from yieldloom.study import Study

SETTINGS = Settings(tabular_forest=ForestSettings(n_trees=10, max_depth=5))


def write_training_sources(directory, held_out_factor=1.0, n_towns=30):
    """Write the synthetic training tables, omitting all harvests for the first town and 20/21 for the second."""
    tables = samples.make_learnable_tables(n_towns, held_out_factor)
    tables["harvest_reports"] = (
        tables["harvest_reports"][5:6] + tables["harvest_reports"][7:]
    )
    return samples.write_sources(directory, **tables)


def predictions_by_key(rows):
    return {(row.municipality, row.season_start): row.predicted_sc_ha for row in rows}


def test_saved_model_is_self_contained_and_has_no_holdout_leakage(spark, tmp_path):
    study = Study(
        spark, write_training_sources(tmp_path / "raw"), tmp_path / "out", SETTINGS
    )
    rows = preharvest.train_and_forecast(study).collect()
    unharvested_keys = {
        (row.municipality, row.season_start) for row in rows if row.yield_sc_ha is None
    }
    assert unharvested_keys == {
        ("Town N1", 2020),
        *(("Town N0", start) for start in range(2019, 2024)),
    }
    assert len(rows) == 35 and {(row.n_days, row.n_train) for row in rows} == {(9, 115)}
    assert (
        study.store.read(preharvest.FORECASTS)
        .dropna()
        .corr("yield_sc_ha", "predicted_sc_ha")
        > 0.8
    )

    # Adding towns would shift the category codes if they were not saved with the model.
    expanded_study = Study(
        spark, write_training_sources(tmp_path / "later", n_towns=40), tmp_path / "out"
    )
    predictions = predictions_by_key(preharvest.forecast(expanded_study).collect())
    assert len(predictions) == 45 and {
        key: predictions[key] for key in predictions_by_key(rows)
    } == pytest.approx(predictions_by_key(rows))

    perturbed_study = Study(
        spark,
        write_training_sources(tmp_path / "other", held_out_factor=1.5),
        tmp_path / "out",
        SETTINGS,
    )
    assert predictions_by_key(
        preharvest.train_and_forecast(perturbed_study).collect()
    ) == pytest.approx(predictions_by_key(rows))


def test_empty_training_set_logs_warning_and_saves_no_model(
    spark, empty_dir, tmp_path, caplog
):
    study = Study(spark, empty_dir, tmp_path)
    with caplog.at_level(logging.WARNING):
        assert preharvest.train_and_forecast(study).isEmpty()
    assert "no harvested season" in caplog.text
    with pytest.raises(MissingInputError):
        preharvest.forecast(study)
