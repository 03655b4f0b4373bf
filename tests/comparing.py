"""Helpers for comparing Spark results with reference SQL results and with each other, ignoring row order."""

import contextlib
import io
import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from yieldloom.queries.sql import load_statement


def run_sql(name: str, source_dir) -> pa.Table:
    """Run a named SQL statement against the raw tables in ``source_dir``."""
    return run_sql_text(load_statement(name), source_dir)


def run_sql_text(sql: str, source_dir) -> pa.Table:
    """Run a SQL string in DuckDB against the Parquet tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_normalize_type(dtype) for dtype in actual.schema.types] == [
        _normalize_type(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            mismatches = {
                name: (a, b)
                for name, a, b in zip(actual.column_names, actual_row, expected_row)
                if not _close(a, b)
            }
            assert not mismatches, f"in the row {actual_row[:4]}"


def _normalize_type(dtype: pa.DataType) -> str:
    return (
        f"list<{_normalize_type(dtype.value_type)}>"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so floating-point noise cannot reorder rows that have a key."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _close(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def list_parquet_files(directory) -> set[Path]:
    """List Parquet part files under a directory recursively. Each write produces new file names."""
    return set(Path(directory).rglob("part-*.parquet"))


def read_output_lines(directory) -> list[str]:
    """Read all lines from the text or CSV part files in a directory, in file name order."""
    return [
        line
        for path in sorted(Path(directory).glob("part-*"))
        for line in path.read_text("utf-8").splitlines()
    ]


def count_shuffled_rows(spark, action) -> int:
    """Run ``action`` and return the number of shuffle records written by its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in filter(tracker.getStageInfo, stage_ids)
    )
