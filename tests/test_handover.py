"""Tests for exporting tables as CSV with their original headers and building from those files."""

import csv
import logging
from pathlib import Path

import pytest

from tests import samples
from tests.comparing import assert_same_table, run_sql
from yieldloom.jobs import exchange
from yieldloom.sources.files import MissingInputError
from yieldloom.study import Study


def read_records(directory):
    rows = []
    for path in sorted(directory.glob("part-*")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_year_exports_are_parsed_by_header_and_used_in_water_balance(
    spark, tmp_path, caplog
):
    # Synthetic export files.
    exports = {
        "wide": [
            "\ufeffETo (mm/d);x;Municipio;Chuva (mm);Data;Data",
            "5;; ALTO ;10,5;2020-01-02;no",
            "1;2",
            None,
        ],
        "short": [
            "Chuva (mm);Data;Municipio",
            "3;2020-01-03;Alto",
            "3;2020-02-30;Alto",
            "3;2020-01-03; ",
        ],
        "wrong": ["Data;Chuva", "2020-01-02;3"],
        "spoilt": ["Data;Municipio;Chuva (mm)", "02/01/2020;Alto;3"],
    }
    lines = [
        {"file_name": name, "line_text": line}
        for name, file_lines in exports.items()
        for line in file_lines
    ]
    study = Study(
        spark,
        samples.write_sources(tmp_path / "raw", climate_year_lines=lines),
        tmp_path / "out",
    )
    with caplog.at_level(logging.WARNING):
        actual_df = exchange.ingest_year_exports(study)
    assert_same_table(actual_df, run_sql("year_export_ingest", study.raw.folder))
    expected_outcomes = (
        "kept bad_fields bad_fields kept bad_date no_name bad_header bad_date".split()
    )
    assert [row.outcome for row in sorted(actual_df.collect())] == expected_outcomes
    assert (
        "lack Municipio, Chuva (mm), such as wrong" in caplog.text
        and "record, such as spoilt" in caplog.text
    )
    assert study.water_balance().first()[:5] == ("alto", 2020, 2, 13.5, 4.0)
