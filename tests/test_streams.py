"""Tests that streaming results match batch results regardless of micro-batch boundaries, order and restarts."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.comparing import (
    assert_same_table,
    list_parquet_files,
    get_physical_plan,
    run_sql,
)
from yieldloom.plans.run_logs import SUMMARY_HEADER
from yieldloom.sources.merge import PartitionedTable
from yieldloom.streaming import feeds, runner
from yieldloom.streaming.runner import TriggerConfig
from yieldloom.study import Study

N_FILES = 3


def test_new_summary_header_retracts_log_scores_in_running_stream(spark, tmp_path):
    log_dir = tmp_path / "raw" / "run_log.parquet"
    log_dir.mkdir(parents=True)
    texts = [
        SUMMARY_HEADER,
        "t - INFO - trees | R²: 0.5 | RMSE: 4 sc/ha",
        SUMMARY_HEADER,
    ]
    lines = samples.make_raw_table(
        "run_log", [{"log_name": "a.log", "line_text": text} for text in texts]
    )

    def ingest_and_get_models(batch, file_name):
        pq.write_table(batch, tmp_path / file_name)
        (tmp_path / file_name).rename(log_dir / file_name)
        spark.streams.active[0].processAllAvailable()
        scores_df = spark.read.schema(feeds.SCORES_SCHEMA).parquet(
            str(tmp_path / "out/streams/scores/table")
        )
        return [row.model for row in scores_df.collect()]

    with ThreadPoolExecutor() as pool:
        study = Study(spark, log_dir.parent, tmp_path / "out")
        stream_future = pool.submit(
            feeds.stream_scores, study, TriggerConfig(interval="100 milliseconds")
        )
        try:
            while not (spark.streams.active or stream_future.done()):
                time.sleep(0.1)
            assert ingest_and_get_models(lines[:2], "first.parquet") == ["trees"]
            assert ingest_and_get_models(lines[2:], "second.parquet") == []
        finally:
            for query in spark.streams.active:
                query.stop()
    assert stream_future.result().isEmpty()
    assert spark.read.parquet(str(tmp_path / "out/streams/scores/state")).count() == 1


@pytest.mark.parametrize(
    ("stream", "feed", "statement", "n_tables"),
    [
        (feeds.stream_monthly_ndvi, "ndvi_readings", "ndvi_by_month", 1),
    ],
)
def test_late_arriving_record_reads_and_rewrites_only_affected_bucket(
    spark, tmp_path, monkeypatch, stream, feed, statement, n_tables
):
    tables = samples.make_learnable_tables()
    raw_dir = tmp_path / "raw"
    original_read = PartitionedTable.read
    files_read = []
    for name, rows in tables.items():
        (raw_dir / f"{name}.parquet").mkdir(parents=True)
        pq.write_table(
            samples.make_raw_table(name, rows),
            raw_dir / f"{name}.parquet" / "first.parquet",
        )

    def list_output_files():
        return {
            path
            for name in ("table", "state")
            for directory in tmp_path.rglob(name)
            for path in list_parquet_files(directory)
        }

    def read_spy(table, partitions=None):
        df = original_read(table, partitions)
        files_read[-1].update(df.inputFiles() if partitions else ())
        return df

    stream(Study(spark, raw_dir, tmp_path / "out"))
    monkeypatch.setattr(PartitionedTable, "read", read_spy)
    for i in range(3):
        files_before = list_output_files()
        files_read.append(set())
        pq.write_table(
            samples.make_raw_table(feed, tables[feed][:1]),
            raw_dir / f"{feed}.parquet" / f"{i}.parquet",
        )
        result_df = stream(Study(spark, raw_dir, tmp_path / "out"))
        assert (
            len(files_before) > 30
            and len(files_before - list_output_files())
            == len(list_output_files() - files_before)
            == n_tables
        )
    assert [len(paths) for paths in files_read] == [n_tables] * 3
    assert (
        len({tuple(path.split("/")[-3:-1]) for paths in files_read for path in paths})
        == 1
    )
    expected = run_sql(statement, raw_dir)
    assert_same_table(result_df.select(*expected.column_names), expected)


def test_season_backlog_is_aggregated_without_sort_using_more_partitions(
    spark, learnable_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    materialize = runner.materialize
    plans = []
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    monkeypatch.setattr(
        runner,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    feeds.stream_season_totals(Study(session, learnable_dir, tmp_path))
    assert (
        "Sort" not in plans[0]
        and int(re.search(r"(\d+)\), ENSURE_REQUIREMENTS", plans[0])[1]) > 8
    )
    assert session.conf.get(runner.INITIAL_PARTITIONS_CONF, None) is None


def test_backlog_is_fully_appended_in_size_limited_batches(
    spark, tmp_path, monkeypatch
):
    readings = samples.make_raw_table(
        "climate_readings", samples.make_dirty_tables()["climate_readings"]
    )
    (tmp_path / "climate_readings.parquet").mkdir()
    for file_index in range(N_FILES):
        chunk = readings.take(list(range(file_index, len(readings), N_FILES)))
        pq.write_table(
            chunk, tmp_path / "climate_readings.parquet" / f"{file_index}.parquet"
        )
    monkeypatch.setattr(feeds, "APPENDED_BYTES_PER_BATCH", 1)
    study = Study(spark, tmp_path, tmp_path / "out")
    assert_same_table(
        feeds.ingest_climate(study).select("reading_id"),
        study.climate().select("reading_id"),
    )
    assert (
        len(list(tmp_path.glob("out/streams/climate/checkpoint/commits/[0-9]*")))
        == N_FILES
    )
