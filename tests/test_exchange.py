"""Tests for file ingestion and CSV and text exports. All file contents are synthetic."""

import csv
import logging

import pytest

from tests import samples
from tests.comparing import count_shuffled_rows, read_output_lines
from yieldloom.jobs import exchange, reports, tables
from yieldloom.operators.columns import MissingColumnsError
from yieldloom.plans.run_logs import SUMMARY_HEADER, format_result_line
from yieldloom.settings import MONTHLY
from yieldloom.sources import csv_files
from yieldloom.sources.text_files import read_lines
from yieldloom.study import Study


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        'a,"b"',
        " padded ",
        "two\nlines",
        "carriage\r\nreturn",
        "back\\slash",
        "São",
        "#note",
        "",
        None,
    ]
    rows = list(enumerate(texts))
    csv_files.write_csv(
        spark.createDataFrame(rows, "id int, text string"), str(tmp_path / "csv")
    )
    actual_df = csv_files.read_csv(spark, str(tmp_path / "csv"), "id int, text string")
    assert sorted(map(tuple, actual_df.collect())) == rows


def test_reads_source_csv_with_semicolons_and_decimal_commas(spark, tmp_path):
    path = tmp_path / "climate.csv"
    path.write_text(
        'Municipio;Extra;Chuva (mm);Data\nAlto;x;3,5;2020-10-01\n"A;B";y;--;junk\n',
        "utf-8-sig",
    )
    rows = (
        csv_files.read_source_csv(spark, str(path), csv_files.CLIMATE_LAYOUT, ";")
        .orderBy("reading_id")
        .collect()
    )
    actual = [
        (row.reading_id, row.municipality, row.obs_date, row.rain, row.tmax)
        for row in rows
    ]
    assert actual == [
        (1, "Alto", "2020-10-01", 3.5, None),
        (2, "A;B", "junk", None, None),
    ]
    with pytest.raises(MissingColumnsError, match="data, valor, municipio"):
        csv_files.read_source_csv(spark, str(path), csv_files.NDVI_LAYOUT, ";")


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines = [f"line {i}" if i % 7 else "" for i in range(600)]
    (tmp_path / "a.log").write_text("\n".join(lines[:100]) + "\n")
    (tmp_path / "b.log").write_text("\n".join(lines[100:]) + "\n")
    rows = read_lines(session, str(tmp_path)).collect()
    assert sorted((row.line_id, row.line_text) for row in rows) == list(
        enumerate(lines, 1)
    )


def test_ndvi_export_has_header_and_four_decimal_places(spark, tmp_path):
    readings = [
        {"obs_date": "2020-10-01", "layer": "A,_B", "ndvi": value}
        for value in (0.5, -0.00001, None)
    ]
    source_dir = samples.write_sources(
        tmp_path / "raw",
        ndvi_readings=readings,
        study_municipalities=[{"municipality": "A, B"}],
    )
    study = Study(spark, source_dir, tmp_path / "out")
    for _ in range(2):
        exchange.export_ndvi(study)
    assert read_output_lines(study.store.path(exchange.NDVI_EXPORT)) == [
        "obs_date,ndvi,municipality",
        '2020-10-01,0.5000,"A, B"',
        '2020-10-01,0.0000,"A, B"',
        '2020-10-01,,"A, B"',
    ]


def test_rejected_bulletins_are_logged_with_missing_columns(
    spark, awkward_dir, tmp_path, caplog
):
    study = Study(spark, awkward_dir, tmp_path)
    records = exchange.ingest_bulletins(study).orderBy("file_id", "record_no").collect()
    assert [(row.file_id, row.record_no) for row in records] == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 1),
        (4, 4),
        (9, 1),
    ]
    assert (records[4].municipality, records[4].season, records[4].region) == (
        'Vale "Velho", Sul',
        "99/00",
        None,
    )
    assert "lack AREA TOTAL,Município, such as bulletin_5.csv" in caplog.text
    assert study.store.read(exchange.REJECTED_BULLETINS).count() == 5


def test_results_report_content_and_warnings(spark, tmp_path, caplog):
    study = Study(spark, tmp_path / "raw", tmp_path / "out")
    study.run_log.append(SUMMARY_HEADER, format_result_line("stale_model", 0.1, 9.0))
    study.run_log.append(
        SUMMARY_HEADER,
        format_result_line("net_3layers", 0.71, 5.206),
        "x | y",
        format_result_line("flat", None, 1),
    )
    no_results_df = spark.createDataFrame(
        [(1, "silent.log", "nothing")],
        "line_id long, log_name string, line_text string",
    )
    with caplog.at_level(logging.WARNING):
        reports.write_results_report(study, study.run_log.read().union(no_results_df))
    lines = read_output_lines(study.store.path(reports.RESULTS_REPORT))
    assert lines[:5] == [
        "Results of run.log",
        "  Flat: R² n/a, RMSE 1.00 sc/ha",
        "  Net 3Layers: R² 0.7100, RMSE 5.21 sc/ha",
        "Results of silent.log",
        "  Hibrido Anual: R² 0.0000, RMSE 0.00 sc/ha (placeholder: the log holds no results)",
    ]
    assert len(lines) == 7
    assert "1 of 3 result lines cannot be parsed" in caplog.text
    assert "1 logs hold no results" in caplog.text


def test_exported_correlation_matrix_is_square_with_display_names(
    spark, learnable_dir, tmp_path
):
    study = Study(spark, learnable_dir, tmp_path)
    tables.build_features_from_sources(study, MONTHLY)
    reports.correlate_monthly_features(study)
    rows = list(
        csv.DictReader(read_output_lines(tmp_path / "results" / "monthly_correlation"))
    )
    assert [row["variable"] for row in rows] == list(rows[0])[1:]
    assert rows[0]["variable"] == "Yield (sc/ha)"
    assert float(rows[0]["NDVI"]) > 0.8
    assert rows[0]["Wind (m/s)"] == ""


def test_write_csv_limits_records_per_file_and_preserves_order(spark, tmp_path):
    csv_files.write_csv(spark.range(600_000, numPartitions=1), str(tmp_path / "csv"))
    lines_per_file = [
        path.read_text().split() for path in sorted((tmp_path / "csv").glob("part-*"))
    ]
    assert [(lines[0], len(lines) - 1) for lines in lines_per_file] == [
        ("id", 250_000),
        ("id", 250_000),
        ("id", 100_000),
    ]
    assert [int(line) for lines in lines_per_file for line in lines[1:]] == list(
        range(600_000)
    )


def test_source_csv_gets_sequential_ids_across_splits_without_full_shuffle(
    spark, tmp_path
):
    session, rows = spark.newSession(), []
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    for name, numbers in {"a": range(1, 101), "b": range(101, 1001)}.items():
        (tmp_path / f"{name}.csv").write_text(
            "Data;Municipio\n" + "".join(f"2020-10-03;{n}\n" for n in numbers)
        )

    def collect_rows():
        rows.extend(
            csv_files.read_source_csv(
                session, str(tmp_path), csv_files.CLIMATE_LAYOUT, ";"
            ).collect()
        )

    assert count_shuffled_rows(session, collect_rows) < 100
    assert sorted((row.reading_id, row.municipality) for row in rows) == [
        (n, str(n)) for n in range(1, 1001)
    ]
