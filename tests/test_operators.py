"""Tests of the generic operators against brute-force references, using data with nulls, duplicates and key skew."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_table, get_physical_plan
from yieldloom.operators import codes, columns, joins, ordering, statistics, windows
from yieldloom.operators.scaling import minmax_scale, store_and_scale
from yieldloom.operators.tally import MetricsObserver
from yieldloom.operators.windows import RollingSumSpec

WINDOW_FRAMES = [
    RollingSumSpec("short", "x", 3),
    RollingSumSpec("multiple", "x", 9, min_values=4),
    RollingSumSpec("uneven", "x", 7, min_values=2),
]


@pytest.fixture(scope="module")
def series():
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    return [
        (rng.choice(keys), time, rng.choice([None, None, 0.1, 2.5, -7.0]))
        for time in range(300)
    ]


def make_series_df(spark, series):
    return spark.createDataFrame(series, "key string, time int, x double").repartition(
        5
    )


def reference_rolling_aggregates(rows, spec):
    for end in range(len(rows)):
        values = [
            x
            for _, _, x in rows[max(0, end + 1 - spec.rows) : end + 1]
            if x is not None
        ]
        yield rows[end][1], sum(values) if len(values) >= spec.min_values else None


def assert_rolling_matches_reference(result_df, groups):
    rows = result_df.collect()
    assert len(rows) == sum(map(len, groups))
    for spec in WINDOW_FRAMES:
        expected = dict(
            entry
            for group in groups
            for entry in reference_rolling_aggregates(group, spec)
        )
        assert {row.time: row[spec.name] for row in rows} == pytest.approx(expected)


def group_by_key(series):
    return [
        [row for row in series if row[0] == key] for key in {row[0] for row in series}
    ]


def test_rolling_sums(spark, series):
    assert_rolling_matches_reference(
        windows.rolling_sums(
            make_series_df(spark, series), WINDOW_FRAMES, ["key"], ["time"]
        ),
        group_by_key(series),
    )


@pytest.mark.parametrize("block_rows", [1, 13])
@pytest.mark.parametrize("keys", [["key"], []])
def test_blockwise_rolling_sums_are_independent_of_block_size(
    spark, series, keys, block_rows
):
    result_df = windows.blockwise_rolling_sums(
        make_series_df(spark, series), WINDOW_FRAMES, keys, ["time"], block_rows
    )
    assert "SinglePartition" not in get_physical_plan(result_df)
    assert_rolling_matches_reference(
        result_df, group_by_key(series) if keys else [series]
    )


def test_extreme_value_causes_no_precision_loss_in_later_windows(spark):
    rows = [("a", time, 1e300 if time == 0 else 0.5) for time in range(20)]
    assert_rolling_matches_reference(
        windows.rolling_sums(
            make_series_df(spark, rows), WINDOW_FRAMES, ["key"], ["time"]
        ),
        [rows],
    )


def test_previous_period_skips_gaps_but_not_nulls(spark):
    rows = [
        ("a", 1, 1.0),
        ("a", 1, 3.0),
        ("a", 4, None),
        ("a", 5, 9.0),
        ("a", 5, 9.0),
        ("b", 6, 1.0),
    ]
    lagged_df = windows.with_previous_period(
        make_series_df(spark, rows), {"before": F.avg("x")}, ["key"], "time"
    )
    assert [row.before for row in lagged_df.orderBy("time").collect()] == [
        None,
        None,
        2.0,
        None,
        None,
        None,
    ]


def test_global_row_numbers_span_multiple_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = ordering.with_global_row_number(
        session.range(1000).repartition(3), [F.desc("id")]
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted(map(tuple, numbered_df.collect())) == [
        (i, 1000 - i) for i in range(1000)
    ]


@pytest.mark.parametrize("n_rows", [2, 5, 13])
def test_contiguous_folds_assign_remainder_to_first_folds(spark, n_rows):
    folds_df = spark.range(1, n_rows + 1).select(
        ordering.assign_contiguous_fold("id", F.lit(n_rows), 5)
    )
    blocks = np.array_split(range(n_rows), 5)
    assert [row[0] for row in folds_df.collect()] == [
        fold for fold, block in enumerate(blocks) for _ in block
    ]


def test_sample_is_uniform_and_depends_only_on_keys_and_seed(spark):
    def sample_ids(df, seed=1):
        return {
            row.id
            for row in ordering.deterministic_sample(df, ["id"], 1000, seed).collect()
        }

    ids = sample_ids(spark.range(20_000))
    assert len(ids) == 1000
    assert (
        ids
        == sample_ids(spark.range(20_000).repartition(7))
        != sample_ids(spark.range(20_000), seed=2)
    )
    assert all(
        190 < count < 310
        for count in Counter(row_id // 5000 for row_id in ids).values()
    )
    assert sample_ids(spark.range(40)) == set(range(40))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_at_scale, series, how):
    facts_df = make_series_df(spark_at_scale, series + [("hot", 0, 1.0)] * 50)
    lookup_df = spark_at_scale.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, y int"
    )
    salted_df = joins.salted_join(facts_df, lookup_df, ["key"], how, rows_per_salt=20)
    assert_same_table(salted_df, facts_df.join(lookup_df, "key", how))


def test_salted_join_distributes_duplicate_rows_across_partitions(spark_at_scale):
    session = spark_at_scale.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts_df = session.range(6400, numPartitions=32).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    )
    joined_df = joins.salted_join(
        facts_df, session.range(6400).toDF("key"), ["key"], "inner", rows_per_salt=100
    )
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 6400 / 4


@pytest.mark.parametrize(
    ("note", "is_shuffled"),
    [
        ("repeat('x', 100)", False),
        ("repeat('x', 2000)", True),
        ("map(1, array(struct('x' AS text), NULL))", False),
        ("map(1, array(struct(repeat('x', 2000) AS text), NULL))", True),
        ("map_from_arrays(sequence(1, 200), sequence(1, 200))", True),
    ],
)
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, series, note, is_shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(joins.BROADCAST_BYTES_SETTING, "1000")
    lookup_df = session.createDataFrame([("hot",)], "key string").withColumn(
        "note", F.expr(note)
    )
    plan = get_physical_plan(
        joins.lookup_join(make_series_df(session, series), lookup_df, ["key"])
    )
    assert ("SortMergeJoin" in plan) == is_shuffled


def test_minmax_scale(spark):
    rows = [
        (0, 2.0, 5, True),
        (1, None, 5, True),
        (2, 4.0, 5, True),
        (3, 6.0, 9, False),
    ]
    df = spark.createDataFrame(rows, "id int, x double, flat int, train boolean")

    def collect_scaled(fit_where):
        return [
            (row.x, row.flat)
            for row in minmax_scale(df, ["x", "flat"], fit_where=fit_where).collect()
        ]

    assert collect_scaled(F.col("train")) == [
        (0.5, 0.0),
        (0.0, 0.0),
        (1.0, 0.0),
        (1.5, 0.0),
    ]
    assert collect_scaled(None)[-1] == (1.0, 1.0)
    assert collect_scaled(F.lit(False)) == [(None, None)] * 4


def test_grains_are_scaled_independently_without_case_expressions(spark):
    rows = [
        (0, "daily", 2.0),
        (1, "daily", None),
        (2, "daily", 8.0),
        (3, "monthly", 5.0),
        (4, "season", 1.0),
    ]
    df = spark.createDataFrame(rows, "id int, grain string, x double")
    scaled_df = store_and_scale(df, ["x"], "rows", fit_where="id < 4")
    assert [row.x for row in scaled_df.orderBy("id").collect()] == [
        0.25,
        0.0,
        1.0,
        0.0,
        None,
    ]
    assert "CASE" not in get_physical_plan(scaled_df)
    assert store_and_scale(df.where("id < 0"), ["x"], "rows").isEmpty()


def test_category_codes_follow_code_point_order_per_grain(spark):
    rows = [
        ("daily", "b"),
        ("daily", "Á"),
        ("daily", None),
        ("daily", "Z"),
        ("daily", "b"),
        ("season", "Á"),
    ]
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], "id int, grain string, soil string"
    )
    encoded_df = codes.with_category_codes(df, ["soil"], per_grain=True)
    assert [row.soil_code for row in encoded_df.orderBy("id").collect()] == [
        1,
        2,
        -1,
        0,
        1,
        0,
    ]


def test_correlations_are_pairwise_and_null_for_constants(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(200, 3)), columns=["a", "b", "far"])
    pdf["far"] += pdf["a"] + 1e7
    pdf = pdf.assign(flat=0.1).mask(rng.random((200, 4)) < 0.3).assign(empty=np.nan)
    df = spark.createDataFrame(pdf).replace(np.nan, None)
    actual_pdf = (
        statistics.correlation_matrix(df, list(pdf))
        .toPandas()
        .set_index(["feature_x", "feature_y"])
    )
    non_null_mask = pdf.notna().astype(int)
    for name, expected_pdf in (
        ("pearson", pdf.corr()),
        ("n_pairs", non_null_mask.T @ non_null_mask),
    ):
        np.testing.assert_allclose(
            actual_pdf[name].unstack().loc[list(pdf), list(pdf)],
            expected_pdf,
            atol=1e-7,
        )


def test_correlations_merge_batches_without_exploding_value_pairs(spark):
    exprs = [
        "id + 1e9 AS far",
        "id DIV 100 AS steps",
        "IF(id < 100, sin(id), NULL) AS early",
    ]
    df = spark.range(400, numPartitions=4).selectExpr(
        *exprs, "IF(id < 100, cos(id), 1e15) AS leap"
    )
    matrix_df = statistics.correlation_matrix(df, df.columns)
    pdf = df.toPandas()
    assert "explode" not in get_physical_plan(matrix_df)
    actual_pdf = (
        matrix_df.toPandas().set_index(["feature_x", "feature_y"])["pearson"].unstack()
    )
    np.testing.assert_allclose(
        actual_pdf.loc[list(pdf), list(pdf)], pdf.corr(), atol=1e-9
    )


def test_regression_metrics(spark):
    rows = [("a", 1.0, 2.0), ("a", 5.0, 4.0), ("flat", 0.1, 2.1), ("flat", 0.1, 2.1)]
    df = spark.createDataFrame(rows, "model string, y double, guess double")
    metrics = (
        statistics.compute_regression_metrics(df, "y", "guess", ["model"])
        .orderBy("model")
        .collect()
    )
    assert list(map(tuple, metrics)) == [("a", 2, 0.75, 1.0), ("flat", 2, None, 2.0)]


def test_column_with_one_non_null_value_is_not_empty(spark):
    df = spark.range(5000).selectExpr(
        "id", "IF(id = 4999, '', NULL) AS rare", "double('NaN') AS `no value`"
    )
    assert columns.find_empty_columns(df) == ["no value"]
    assert columns.get_numeric_columns(df) == ["id", "no value"]


def test_metrics_observer_counts_rows_pruned_by_optimizer(spark):
    observer = MetricsObserver(spark.range(10), top=F.max("id"))
    observer.rows.join(spark.range(5).where(F.lit(False)), "id").collect()
    assert observer.result() == {"n_rows": 10, "top": 9}
