"""Physical plan tests for large tables: few shuffles, column pruning, no Python UDFs and no single-partition stages."""

import re

import pytest
from pandas.testing import assert_frame_equal

from tests.comparing import assert_same_table, get_physical_plan, count_shuffled_rows
from yieldloom.jobs import tables
from yieldloom.operators.partitioning import (
    MAX_ROWS_PER_KEY_SETTING,
    SMALL_TABLE_SETTING,
    TASK_BYTES_SETTING,
)
from yieldloom.plans import features, master, model_inputs, seasonal, water
from yieldloom.session import materialize, get_shuffle_partitions, store
from yieldloom.settings import DAILY, MONTHLY, SEASON, Settings
from yieldloom.sources.store import TableStore
from yieldloom.study import Study


@pytest.fixture(scope="module")
def study(spark_at_scale, awkward_dir):
    return Study(spark_at_scale, awkward_dir)


def extract_main_branch(plan: str) -> str:
    """Return the plan from the root operator through the first scan, which reads the largest table."""
    return plan[: re.search("Scan .*", plan).end()]


@pytest.mark.parametrize(
    "plan_of",
    [
        Study.daily,
        Study.daily_with_reserves,
        lambda study: master.master(study.daily(), MONTHLY),
        lambda study: master.narrow_master(study.daily(), SEASON),
        lambda study: seasonal.compute_calendar_rolling_sums(study.daily()),
        lambda study: seasonal.aggregate_by_growth_stage(study.daily()),
        lambda study: water.compute_daily_soil_water(study.year_rows()),
    ],
)
def test_readings_are_partially_aggregated_before_first_of_two_shuffles(study, plan_of):
    plan = get_physical_plan(plan_of(study))
    assert not re.search(
        "SinglePartition|Python|Arrow|NestedLoop|Cartesian|Broadcast", plan
    )
    stages = extract_main_branch(plan).split("Exchange")
    assert len(stages) == 3
    assert "partial_" in stages[-1]


def test_small_input_is_shuffled_once_and_never_broadcast(spark, awkward_dir):
    plan = get_physical_plan(master.master(Study(spark, awkward_dir).daily(), MONTHLY))
    assert re.findall(r"\w*Exchange", extract_main_branch(plan)) == ["Exchange"]


@pytest.mark.parametrize(("key_rows", "n_shuffles"), [(1_000_000, 1), (1, 2)])
def test_large_input_avoids_sort_aggregate_and_shuffles_twice_only_when_skewed(
    spark, awkward_dir, key_rows, n_shuffles
):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "1")
    session.conf.set(MAX_ROWS_PER_KEY_SETTING, str(key_rows))
    daily_df = Study(session, awkward_dir).daily()
    plan = extract_main_branch(get_physical_plan(daily_df))
    assert plan.count("Exchange") == n_shuffles and "SortAggregate" not in plan
    actual, expected = (
        master.sort_by_panel_keys(df).toPandas()
        for df in (daily_df, Study(spark, awkward_dir).daily())
    )
    assert len(actual) > 0
    assert_frame_equal(actual, expected, rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize(
    ("grain", "task_bytes", "is_sorted"),
    [
        (SEASON, 1_000_000, False),
        (MONTHLY, 1_000_000, False),
        (SEASON, 100, True),
        (DAILY, 1_000_000, True),
    ],
)
def test_rollup_avoids_sort_when_seasons_fit_task_size(
    spark, awkward_dir, monkeypatch, grain, task_bytes, is_sorted
):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "1")
    session.conf.set(TASK_BYTES_SETTING, str(task_bytes))
    monkeypatch.setattr(TableStore, "write", lambda self, table, df: df)
    master_df = tables.build_master_from_sources(Study(session, awkward_dir), grain)
    assert (
        "Sort" in extract_main_branch(get_physical_plan(master_df))
    ) == is_sorted and not master_df.isEmpty()
    assert_same_table(
        master_df, master.master(Study(spark, awkward_dir).daily(), grain)
    )


@pytest.mark.parametrize(("most_soils", "n_listed"), [(3, 3), (2, 0)])
def test_daily_weather_uses_first_non_null_soil_with_or_without_soil_list(
    study, monkeypatch, most_soils, n_listed
):
    monkeypatch.setattr(master, "MOST_LISTED_SOILS", most_soils)
    # The soil name with invalid UTF-8 is synthetic test data.
    rows = [
        (1, 1, None),
        (3, 1, b""),
        (2, 1, b"\xe1gua"),
        (4, 2, None),
        (6, 3, b"clay"),
        (5, 3, b""),
    ]
    readings_df = study.spark.createDataFrame(
        rows, "reading_id long, obs_date int, soil binary"
    ).selectExpr(
        "reading_id",
        "obs_date",
        "string(soil) AS soil",
        "'x' AS municipality",
        "2020 AS season_start",
    )
    soils = master.collect_distinct_soils(readings_df)
    daily_df = master.aggregate_daily_weather(readings_df, soils).selectExpr(
        "obs_date", "binary(soil)"
    )
    assert len(soils) == n_listed and dict(daily_df.collect()) == {
        1: b"\xe1gua",
        2: None,
        3: b"",
    }


def test_all_daily_features_share_one_shuffle_and_one_sort(study):
    plan = get_physical_plan(features.build_model_features(materialize(study.daily())))
    assert (plan.count("Exchange"), plan.count("Sort "), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_scan_prunes_unused_columns_and_parses_values_once(study):
    *_, row_filter, scan = re.split(
        r"\+- ",
        extract_main_branch(
            get_physical_plan(seasonal.compute_season_totals(study.daily()))
        ),
    )
    assert "ReadSchema: struct<obs_date:string,municipality:string,rain:double>" in scan
    assert "PushedFilters: [IsNotNull(municipality)]" in scan
    assert (
        row_filter.startswith("Filter")
        and row_filter.count("try_cast") == 1
        and "trim" not in row_filter
    )


def test_panel_prunes_unused_measures_for_every_grain(spark, awkward_dir):
    plan = get_physical_plan(Study(spark, awkward_dir).panel().select("grain", "rain"))
    assert plan.count("FileScan") == 3 and not re.search("ExistingRDD|tmax", plan)


def test_large_panel_rollup_avoids_sort(spark, study, awkward_dir):
    large_df = study.panel()
    assert "Sort" not in get_physical_plan(large_df)
    actual, expected = (
        master.sort_by_panel_keys(df).toPandas()
        for df in (large_df, Study(spark, awkward_dir).panel())
    )
    assert_frame_equal(actual, expected, rtol=1e-12, atol=1e-12)


def test_tabular_sum_partition_count_scales_with_input_size(
    spark, learnable_dir, monkeypatch
):
    session = spark.newSession()
    store_and_scale = model_inputs.store_and_scale
    partition_counts = []

    def store_and_scale_spy(df, *args):
        partition_counts.extend(
            re.findall(
                r"hashpartitioning\(grain#\d+, municipality#\d+, (\d+)\)",
                get_physical_plan(df),
            )
        )
        return store_and_scale(df, *args)

    monkeypatch.setattr(model_inputs, "store_and_scale", store_and_scale_spy)
    session.conf.set(TASK_BYTES_SETTING, "2000")
    Study(session, learnable_dir).tabular_table()
    assert int(partition_counts[0]) > get_shuffle_partitions(session)


def test_single_grain_tabular_query_prunes_partitions_and_columns(spark, awkward_dir):
    plan = get_physical_plan(
        Study(spark, awkward_dir)
        .tabular_table()
        .where(f"grain = '{SEASON}'")
        .select("ndvi")
    )
    (scan,) = (line for line in plan.splitlines() if "FileScan" in line)
    assert (
        re.search(rf"PartitionFilters: \[[^]]*= {SEASON}", scan) and "tmax" not in scan
    )


def make_daily_rain_df(spark):
    """Build a 212-day season for each of 20 municipalities, with rainfall increasing each day."""
    target_exprs = (f"'x' AS {name}" for name in model_inputs.TARGET_COLUMNS)
    daily_df = spark.range(20 * 212).selectExpr(
        "string(id DIV 212) AS municipality", "double(id % 212) AS rain", *target_exprs
    )
    return store(
        daily_df.selectExpr(
            "*", "2020 AS season_start", "DATE '2020-09-01' + int(rain) AS obs_date"
        ),
        "days",
    )


def test_sequences_reuse_feature_shuffle_and_are_scaled_before_truncation(spark):
    features_df = features.build_model_features(make_daily_rain_df(spark))
    rows = []
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: rows.extend(
            model_inputs.build_padded_sequences(
                features_df, DAILY, Settings()
            ).collect()
        ),
    )
    assert (
        n_shuffled < 1.1 * 20 * 212
        and [(row.n_rows, row.n_steps) for row in rows] == [(212, 210)] * 20
    )
    assert [vector[0] for vector in rows[0].vectors] == [
        day / 211 for day in range(210)
    ]


def test_feature_partition_count_scales_with_input_size(spark):
    session = spark.newSession()
    session.conf.set(TASK_BYTES_SETTING, "200")
    assert features.build_model_features(
        make_daily_rain_df(session)
    ).rdd.getNumPartitions() > get_shuffle_partitions(session)


def test_extended_feature_partition_count_scales_with_input_size(spark, learnable_dir):
    session = spark.newSession()
    session.conf.set(TASK_BYTES_SETTING, "2000")
    assert Study(
        session, learnable_dir
    ).extended_features().rdd.getNumPartitions() > get_shuffle_partitions(session)


def test_water_reserves_normalize_name_once_per_line(study):
    assert (
        len(
            re.findall(
                r"lower\(\w*trim\(", get_physical_plan(study.daily_with_reserves())
            )
        )
        == 1
    )
