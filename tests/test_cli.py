"""Test the CLI, from input CSV files to exported tables. All input data is synthetic."""

import csv

import pytest
from yieldloom.cli import main
from yieldloom.plans.run_logs import SUMMARY_HEADER

INPUT_FILES = {
    "climate": (
        "Data,Municipio,Chuva (mm),Solo\n2023-10-01,Alto ,2.5,Clay\n2023-10-02,Alto,4,Clay\n2023-06-01,Alto,9,Clay\n"
    ),
    "ndvi": "data,valor,municipio\n2023-10-09,0.61234,map_unida_Alto_1_1\n",
    "harvest": 'SAFRA,Município,REGIAO,AREA TOTAL,PRODUCAO\n23/24,Alto,North,100,"300,6"\n',
    "logs": f"{SUMMARY_HEADER}\nt - INFO - old_model | R²: 0.5 | RMSE: 4 sc/ha\n",
}


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(*args, source=tmp_path / "raw"):
        return main(
            [
                *map(str, args),
                "--source",
                str(source),
                "--output",
                str(tmp_path / "out"),
            ]
        )

    return run_cli


def test_missing_input_is_logged_and_returns_exit_code_one(run, caplog):
    assert run("correlate") == 1
    assert "monthly_features is missing" in caplog.text


def test_train_returns_exit_code_one_when_all_forecasts_are_skipped(run, caplog):
    assert run("train") == 1
    assert caplog.text.count("Skipped the") == 3
