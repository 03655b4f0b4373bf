"""Tests that merges rewrite only affected partitions and are safe to retry after an interruption."""

import shutil

import pytest

from tests import samples
from tests.comparing import get_physical_plan
from yieldloom.jobs import refresh
from yieldloom.operators.joins import Lookup
from yieldloom.plans.bulletins import read_records
from yieldloom.sources.merge import PartitionedTable
from yieldloom.study import Study

SCHEMA = "key string, value int, part int"


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "part")
    table.create(spark.createDataFrame([("a", 1, 1), ("b", 2, 1), ("c", 3, 2)], SCHEMA))
    return table


def collect_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_upsert_retry_recovers_partition_deleted_by_interrupted_write(
    spark, table, monkeypatch
):
    def fail_after_partition_delete(self, df, mode):
        shutil.rmtree(f"{self.path}/part=1")
        raise InterruptedError

    updates_df = spark.createDataFrame([("a", 10, 1), ("d", 4, 3)], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_overwrite", fail_after_partition_delete)
        table.upsert(updates_df, ["key"])
    table.upsert(updates_df, ["key"])
    assert collect_sorted_rows(table) == [
        ("a", 10, 1),
        ("b", 2, 1),
        ("c", 3, 2),
        ("d", 4, 3),
    ]


def test_replace_can_delete_all_rows_in_partition(spark, table):
    table.replace(
        spark.createDataFrame([("c", 2)], "key string, part int"),
        spark.createDataFrame([], SCHEMA),
    )
    assert collect_sorted_rows(table) == [("a", 1, 1), ("b", 2, 1)]
    assert table.exists()


def test_date_filters_for_affected_months_are_pushed_down(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    months = [
        ("Alto", 1999, 1999, 12),
        ("Alto", 1999, 2000, 1),
        ("Alto", 2023, 2023, 10),
    ]
    affected_df = session.createDataFrame(
        months, "municipality string, season_start int, obs_year int, obs_month int"
    )
    for readings_df in refresh.load_readings_for_months(
        Study(session, awkward_dir), Lookup(affected_df)
    ):
        pushed_filters = get_physical_plan(readings_df).partition("PushedFilters")[2]
        for start, end in (("1999-12-01", "2000-01-31"), ("2023-10-01", "2023-10-31")):
            assert (
                f"And(GreaterThanOrEqual(obs_date,{start}),LessThanOrEqual(obs_date,{end}))"
                in pushed_filters
            )


def test_late_arriving_soil_change_leaves_no_stale_row(spark, tmp_path):
    day_key = {"obs_date": "2020-10-01", "municipality": "Alto"}
    source_dir = samples.write_sources(
        tmp_path / "raw",
        climate_readings=[
            {**day_key, "soil": "Sand", "received_at": samples.LATE_ARRIVAL},
            {**day_key, "soil": "Clay"},
        ],
        ndvi_readings=[{"obs_date": "2020-10-09", "layer": "Alto", "ndvi": 0.5}],
        harvest_reports=[
            {
                "season": "20/21",
                "municipality": "Alto",
                "region": "N",
                "area": "1",
                "production": "3",
            }
        ],
        study_municipalities=[{"municipality": "Alto"}],
    )
    study = Study(spark, source_dir, tmp_path / "out")
    assert [
        row.soil
        for row in refresh.initialize_monthly_master(
            study, samples.LATE_ARRIVAL
        ).collect()
    ] == ["Clay"]
    assert [
        row.soil
        for row in refresh.refresh_monthly_master(study, samples.LATE_ARRIVAL).collect()
    ] == ["Sand"]
