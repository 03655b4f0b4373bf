"""Test Pfair source mixing against a slot-by-slot reference simulation."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_ROWS
from yieldloom.llm import queries
from yieldloom.llm.mixing import Mixture, mix_sources, tempered_mixture, with_schedule


def make_docs(spark, sizes):
    sources = Counter(sizes).elements()
    return spark.createDataFrame(
        [(doc_id, "text", source) for doc_id, source in enumerate(sources)], DOCS_SCHEMA
    )


def simulate_schedule(parts, n_blocks):
    """Return the source of each slot, earliest deadline first, until the chosen source has no blocks left."""
    weights = {
        source: Fraction(part, sum(parts.values())) for source, part in parts.items()
    }
    scheduled, order = Counter(), []
    while True:
        released = [
            source
            for source, weight in weights.items()
            if math.floor(scheduled[source] / weight) <= len(order)
        ]
        next_source = min(
            released,
            key=lambda source: math.ceil((scheduled[source] + 1) / weights[source]),
        )
        if scheduled[next_source] == n_blocks[next_source]:
            return order
        scheduled[next_source] += 1
        order.append(next_source)


def assert_fair_schedule(rows):
    """Assert that slots are contiguous and within their windows, and each source's absolute lag is under one block."""
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert len({row.position for row in rows}) == len(rows)
    weights = {row.source: row.weight for row in rows}
    slots = sorted({(row.slot, row.source) for row in rows if row.selected})
    scheduled = Counter()
    assert [slot for slot, _ in slots] == list(range(len(slots)))
    for slot, source in slots:
        scheduled[source] += 1
        assert all(
            abs(scheduled[name] - weight * (slot + 1)) < 1
            for name, weight in weights.items()
        )
    return [source for _, source in slots]


@pytest.mark.parametrize(
    "parts, block_rows",
    [
        ({"a": 5, "b": 3, "c": 2}, 1),
        ({"a": 41, **dict.fromkeys("bcdefgh", 1), "i": 13}, 3),
        ({"a": 1}, 4),
    ],
)
def test_schedule_is_earliest_deadline_first(spark, parts, block_rows):
    sizes = {source: 700 if source == "a" else 100 for source in parts}
    rows = with_schedule(
        make_docs(spark, sizes), Mixture(parts, block_rows=block_rows)
    ).collect()
    assert len(rows) == sum(sizes.values())
    assert assert_fair_schedule(rows) == simulate_schedule(
        parts, {source: math.ceil(n / block_rows) for source, n in sizes.items()}
    )


def test_mixture_is_ordered_and_independent_of_partitioning(spark):
    sizes = {"a": 300, "b": 60}
    mixture = Mixture({"a": 0.75, "b": 0.25})
    mixed = mix_sources(make_docs(spark, sizes), mixture).collect()
    assert Counter(row.source for row in mixed[:160]) == {"a": 120, "b": 40}
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    schedule = (
        with_schedule(make_docs(other_session, sizes).repartition(5), mixture)
        .where("selected")
        .orderBy("position")
    )
    assert [row.doc_id for row in schedule.collect()] == [row.doc_id for row in mixed]


def test_handles_unlisted_missing_and_null_sources(spark):
    docs = make_docs(spark, {"a": 40, "x": 10, "y": 10, None: 20})
    rows = with_schedule(docs, Mixture({"a": 2, "absent": 7, None: 1})).collect()
    assert {row.source: row.weight for row in rows} == {
        "a": 2 / 3,
        None: 1 / 3,
        "x": 0,
        "y": 0,
    }
    assert all(
        row.selected == (row.slot is not None) == (row.source in ("a", None))
        for row in rows
    )
    assert mix_sources(docs, Mixture({"a": 1}, others=1)).count() == 80
    assert mix_sources(docs, Mixture({"absent": 1})).count() == 0


def test_tempering_flattens_source_weights(spark):
    mixture = tempered_mixture(
        make_docs(spark, {"a": 900, "b": 100, "c": 25, None: 25}), exponent=0.5
    )
    weights = dict(mixture.weights.collect())
    assert {source: weight / weights["c"] for source, weight in weights.items()} == {
        "a": 6,
        "b": 2,
        "c": 1,
        None: 1,
    }


def test_assigns_per_source_weights_and_windows_at_high_cardinality(spark):
    sizes = {"hot": 4000} | {f"s{i}": 8 for i in range(1000)}
    docs = make_docs(spark, sizes)
    total = sum(size**0.7 for size in sizes.values())
    rows = with_schedule(docs, tempered_mixture(docs)).collect()
    expected = {source: size**0.7 / total for source, size in sizes.items()}
    assert {row.source: row.weight for row in rows} == pytest.approx(expected)
    assert len(rows) == sum(sizes.values()) and set(assert_fair_schedule(rows)) == set(
        sizes
    )


def test_long_tail_schedule_is_earliest_deadline_first_and_retains_min_share(
    spark_at_scale,
):
    sizes = {f"s{rank:03}": max(1, round(2000 / rank**1.3)) for rank in range(1, 400)}
    docs = make_docs(spark_at_scale, sizes)
    mixture = queries.corpus_mixture(docs)
    rows = with_schedule(docs, mixture).collect()
    weights = dict(sorted(mixture.weights.collect()))
    n_blocks = {
        source: math.ceil(size / mixture.block_rows) for source, size in sizes.items()
    }
    assert assert_fair_schedule(rows) == simulate_schedule(weights, n_blocks)
    assert sum(row.selected for row in rows) >= 0.99 * queries.MIN_MIXED_SHARE * sum(
        sizes.values()
    )


@pytest.mark.parametrize("small", [{None: 1}, {"c": 300, "d": 40, "e": 2}])
def test_small_sources_do_not_truncate_mixture(spark, small):
    docs = make_docs(spark, {"a": 40_000, "b": 20_000, **small})
    selected_counts = Counter(
        row.source
        for row in mix_sources(docs, queries.corpus_mixture(docs))
        .select("source")
        .collect()
    )
    assert selected_counts.total() >= 0.99 * queries.MIN_MIXED_SHARE * docs.count()
    assert selected_counts["b"] / 20_000 > 1.1 * selected_counts["a"] / 40_000


@pytest.mark.parametrize("weights", [{"a": -1, "b": 2}, {"a": 1, "b": 20_000}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    mixture = Mixture({"web": 12, "books": 4, None: 3}, block_rows=1)
    rows = with_schedule(odd_docs, mixture).collect()
    assert Counter(row[:3] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert len(assert_fair_schedule(rows)) == len(EDGE_CASE_ROWS) and all(
        row.lane == row.row == "mine" for row in rows
    )
    assert Counter(mix_sources(odd_docs, mixture).collect()) == Counter(
        odd_docs.collect()
    )
    assert (
        with_schedule(no_docs, tempered_mixture(no_docs)).count()
        == mix_sources(no_docs, mixture).count()
        == 0
    )


def test_schedules_sample_corpus_without_python_udfs(spark, corpus_dir, corpus_texts):
    schedule = queries.source_schedule(spark, corpus_dir)
    rows = schedule.collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        corpus_texts
    ) and assert_fair_schedule(rows)
    plan = schedule._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan
        for name in (
            "Python",
            "Arrow",
            "Pandas",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )
