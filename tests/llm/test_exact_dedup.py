"""Tests for the cuckoo filter and for exact deduplication backed by a cuckoo filter index."""

import random
from collections import Counter
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import DOCS_SCHEMA, LONG_TEXT
from yieldloom.llm import exact_dedup, queries
from yieldloom.llm.cuckoo import INITIAL_BUCKETS, CuckooFilter
from yieldloom.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    DigestIndex,
    drop_exact_duplicates,
    exact_duplicates,
)
from yieldloom.sources.files import MissingInputError


def random_keys(seed, n_keys):
    rng = random.Random(seed)
    return [rng.getrandbits(64) - 2**63 for _ in range(n_keys)]


def count_occupied_slots(index):
    return sum(
        sum(map(bool, memoryview(row.slots).cast("H")))
        for row in index.filters.collect()
    )


def test_filter_finds_remaining_keys_with_few_false_positives():
    keys = random_keys(1, 7000)
    cuckoo_filter = CuckooFilter(bytes(CuckooFilter.of(keys)))
    assert all(map(cuckoo_filter.delete, keys[:3000]))
    assert all(key in cuckoo_filter for key in keys[3000:])
    assert (
        sum(key in cuckoo_filter for key in keys[:3000] + random_keys(2, 20_000)) < 15
    )


def test_filter_overflows_only_at_high_load_factor():
    cuckoo_filter = CuckooFilter()
    n_inserted = next(
        n for n, key in enumerate(random_keys(3, 1000)) if not cuckoo_filter.insert(key)
    )
    assert 0.9 * 4 * INITIAL_BUCKETS <= n_inserted <= 4 * INITIAL_BUCKETS


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_sample_corpus_matches_reference_sql(request, session, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATES_SQL)
        actual = queries.exact_duplicate_groups(
            request.getfixturevalue(session), corpus_dir
        )
        assert actual.columns == expected.columns
        assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())


def test_normalizes_only_ascii_whitespace(make_docs):
    texts = [
        "a b",
        "a \t\r\n b",
        "a\x0bb",
        " a b",
        "a b ",
        "a b",
        "A b",
        LONG_TEXT,
        LONG_TEXT + ".",
    ]
    keep_id_rows = (
        exact_duplicates(make_docs(texts)).orderBy("doc_id").select("keep_id").collect()
    )
    assert [keep_id for (keep_id,) in keep_id_rows] == [0, 0, 0, 3, 4, 5, 6, 7, 8]


def test_resolves_digest_collisions_by_content(spark, make_docs):
    index = replace(
        DigestIndex.empty(spark, 2),
        digest=lambda content: F.length(content).cast("string"),
    )
    docs = make_docs(["aa", "bb", "aa", "cc", "bb", "ddd"])
    assert sorted(row[:3] for row in index.classify(docs).collect()) == [
        (0, 0, 2),
        (1, 1, 2),
        (2, 0, 2),
        (3, 3, 1),
        (4, 1, 2),
        (5, 5, 1),
    ]
    index_after_delete = index.insert(docs).delete(docs.filter("doc_id = 0"))
    assert [row.doc_id for row in index_after_delete.unseen(docs).collect()] == [0]


def test_index_supports_resize_delete_and_reload(spark, make_docs, tmp_path):
    docs = make_docs([f"text {i}" for i in range(1500)])
    small_index = DigestIndex.empty(spark, 2).insert(docs.filter("doc_id >= 1400"))
    resized_index = small_index.insert(docs)
    sizes_before, sizes_after = (
        [len(row.slots) for row in index.filters.collect()]
        for index in (small_index, resized_index)
    )
    assert min(sizes_after) > max(sizes_before)
    assert count_occupied_slots(resized_index) == resized_index.entries.count() == 1500

    resized_index.delete(spark.range(-5, 10).toDF("doc_id")).save(
        str(tmp_path / "index")
    )
    index = DigestIndex.load(spark, str(tmp_path / "index"))
    assert count_occupied_slots(index) == index.entries.count() == 1490
    new_docs = spark.createDataFrame(
        [(-1, "text 3", ""), (-2, "text\n700", ""), (-3, "text 1450", "")], DOCS_SCHEMA
    )
    assert sorted(row[:4] for row in index.classify(new_docs).collect()) == [
        (-3, 1450, 2, False),
        (-2, 700, 2, False),
        (-1, -1, 1, True),
    ]
    assert sorted(row.doc_id for row in index.unseen(docs).collect()) == list(range(10))


def test_resharding_bounds_keys_per_task(spark, make_docs, monkeypatch):
    find_hits = exact_dedup._hits

    def find_hits_with_size_limit(incoming, stored):
        if len(incoming) > 200:
            raise MemoryError
        return find_hits(incoming, stored)

    monkeypatch.setattr(exact_dedup, "_hits", find_hits_with_size_limit)
    docs = make_docs([f"text {i % 900}" for i in range(1000)])
    small_index = replace(DigestIndex.empty(spark, 1), shard_keys=100).insert(
        docs.filter("doc_id >= 950")
    )
    resharded_index = small_index.insert(docs)
    assert (small_index.n_shards, resharded_index.n_shards) == (1, 18)
    assert (
        count_occupied_slots(resharded_index) == resharded_index.entries.count() == 900
    )
    assert resharded_index.unseen(docs).isEmpty()


def test_loading_incomplete_index_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        DigestIndex.load(spark, str(tmp_path))


def test_handles_skewed_duplicate_group(spark_at_scale):
    docs = spark_at_scale.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'same', string(id)) AS text"
    )
    group_stats = (
        exact_duplicates(docs)
        .groupBy("group_size", "kept")
        .agg(F.count("*"), F.min("keep_id"))
        .collect()
    )
    assert sorted(map(tuple, group_stats)) == [
        (1, True, 20_000, 0),
        (10_000, False, 9999, 1),
        (10_000, True, 1, 1),
    ]


def test_handles_edge_case_rows(odd_docs, no_docs):
    row_counts = Counter(row[:4] for row in exact_duplicates(odd_docs).collect())
    assert {row for row in row_counts if row[2] > 1} == {
        (0, 0, 3, True),
        (1, 0, 3, False),
        (None, 0, 3, False),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (20, 20, 3, True),
        (21, 20, 3, False),
    }
    assert (
        row_counts[20, 20, 3, True],
        row_counts[22, 22, 1, True],
        row_counts[None, None, 1, True],
    ) == (1, 2, 1)
    deduped_df = drop_exact_duplicates(odd_docs)
    rows = deduped_df.collect()
    assert deduped_df.columns == odd_docs.columns and set(rows) <= set(
        odd_docs.collect()
    )
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in row_counts.elements() if row[3]
    )
    assert (
        exact_duplicates(no_docs).count() == drop_exact_duplicates(no_docs).count() == 0
    )
