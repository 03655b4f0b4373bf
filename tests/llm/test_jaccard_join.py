"""Tests for the chosen-path Jaccard similarity join against a brute-force reference."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import LONG_TEXT, replace_random_words, random_text
from yieldloom.llm import chosen_path, queries
from yieldloom.llm.block_filter import find_candidate_blocks
from yieldloom.llm.chosen_path import JoinSettings, miss_probability
from yieldloom.llm.components import connected_components, local_connected_components
from yieldloom.llm.jaccard_join import (
    _compare_blocks,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_classes,
)


def reference_connected_components(neighbors):
    components = {}
    for start in sorted(neighbors):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = start
                stack += neighbors[node]
    return components


def brute_force_jaccard_join(texts, threshold=0.8, shingle_words=5):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = text.lower().split()
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, 1))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    neighbors = {}
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other_id
            for shingle in shingles
            for other_id in inverted_index[shingle]
            if other_id != doc_id
        )
        neighbors[doc_id] = [
            other_id
            for other_id, n in overlaps.items()
            if n / (len(shingles) + len(shingle_sets[other_id]) - n) >= threshold
        ]
    components = reference_connected_components(neighbors)
    return sorted(
        (doc_id, components[doc_id], len(neighbors[doc_id])) for doc_id in texts
    )


def run_jaccard_join(docs, settings=JoinSettings()):
    return sorted(map(tuple, jaccard_join(docs, settings).collect()))


def collect_candidate_blocks(spark, shingle_sets):
    """Return the candidate blocks for each shingle set, using a single cluster with one block per set."""
    rows = [
        (0, node, node, len(shingles), list(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    sets_df = spark.createDataFrame(
        rows,
        "component long, node long, block long, n_shingles long, shingles array<long>",
    )
    return defaultdict(
        set,
        {
            node: set(blocks)
            for node, blocks in find_candidate_blocks(sets_df, 0.8).collect()
        },
    )


def make_skewed_corpus():
    """Generate large near- and exact-duplicate groups, a chain of successive edits, and many texts sharing a passage."""
    rng = random.Random(5)
    original = random_text(rng, 120)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 200)]
    for _ in range(15):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = (
        [replace_random_words(rng, original, rng.randint(1, 2)) for _ in range(150)]
        + [original] * 40
        + chain
    )
    texts += [f"{passage} {random_text(rng, rng.randint(3, 120))}" for _ in range(150)]
    rng.shuffle(texts)
    return texts


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus_texts):
    assert sorted(
        map(tuple, queries.near_duplicate_groups(spark, corpus_dir).collect())
    ) == brute_force_jaccard_join(corpus_texts)


@pytest.mark.parametrize("unfiltered_blocks", [1, 100])
def test_finds_all_edges_with_skewed_buckets_and_large_clusters(
    spark_at_scale, make_docs, unfiltered_blocks
):
    texts = make_skewed_corpus()
    settings = JoinSettings(
        bucket_sets=12, block_sets=40, unfiltered_blocks=unfiltered_blocks
    )
    assert run_jaccard_join(
        make_docs(texts, spark_at_scale), settings
    ) == brute_force_jaccard_join(dict(enumerate(texts)))


def test_candidate_blocks_include_all_matches(spark):
    rng = random.Random(9)
    shingle_sets = [set(rng.sample(range(22), rng.randint(1, 20))) for _ in range(300)]
    candidates = collect_candidate_blocks(spark, shingle_sets)
    for node, shingles in enumerate(shingle_sets):
        matching_blocks = {
            block
            for block, other in enumerate(shingle_sets)
            if len(shingles & other) / len(shingles | other) >= 0.8
        }
        assert matching_blocks - {node} <= candidates[node]


def test_long_chains_and_shared_passages_yield_few_candidate_blocks(spark):
    chain = [set(range(10 * i, 10 * i + 100)) for i in range(500)]
    shared_passage_sets = [
        {*range(-85, 0), *range(10**6 + 15 * i, 10**6 + 15 * (i + 1))}
        for i in range(500)
    ]
    candidates = collect_candidate_blocks(spark, chain + shared_passage_sets)
    assert all(
        node + 1 in candidates[node] and len(candidates[node]) < 20
        for node in range(499)
    )
    assert not any(candidates[node] for node in range(500, 1000))


def test_counts_highly_similar_duplicates_without_block_comparisons(
    make_docs, monkeypatch
):
    rng = random.Random(4)
    original = random_text(rng, 200)
    texts = [replace_random_words(rng, original, 1) for _ in range(600)] + [
        random_text(rng, 30) for _ in range(1200)
    ]
    monkeypatch.setattr("yieldloom.llm.jaccard_join._compare_blocks", None)
    actual = run_jaccard_join(make_docs(texts), JoinSettings(block_sets=50))
    assert actual == [
        (doc_id, 0, 599) if doc_id < 600 else (doc_id, doc_id, 0)
        for doc_id in range(1800)
    ]


def test_near_duplicate_classes_match_brute_force_on_large_clusters(make_docs):
    texts = make_skewed_corpus()
    settings = JoinSettings(block_sets=12, unfiltered_blocks=1)
    actual = sorted(
        map(tuple, near_duplicate_classes(make_docs(texts), settings).collect())
    )
    assert actual == [
        (doc_id, class_id)
        for doc_id, class_id, _ in brute_force_jaccard_join(dict(enumerate(texts)))
    ]


def test_drop_near_duplicates_bounds_block_comparisons_per_document(
    spark, make_docs, monkeypatch
):
    rng = random.Random(3)
    original = random_text(rng, 200)
    suffixes = [random_text(rng, 13) for _ in range(5)]
    texts = [
        f"{replace_random_words(rng, original, 1)} {rng.choice(suffixes)}"
        for _ in range(1500)
    ]
    n_compared = spark.sparkContext.accumulator(0)

    def compare_blocks_spy(threshold, block_rows):
        n_compared.add(len(block_rows))
        return _compare_blocks(threshold, block_rows)

    monkeypatch.setattr(
        "yieldloom.llm.jaccard_join._compare_blocks", compare_blocks_spy
    )
    deduped_df = drop_near_duplicates(make_docs(texts), JoinSettings(block_sets=50))
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert len(texts) <= n_compared.value <= 4 * len(texts)


def test_custom_threshold_and_shingle_size(make_docs):
    rng = random.Random(6)
    texts = [
        replace_random_words(rng, text, n_edits)
        for text in (random_text(rng, 60) for _ in range(20))
        for n_edits in (0, 5, 12)
    ]
    actual = run_jaccard_join(
        make_docs(texts), JoinSettings(threshold=0.5, shingle_words=2)
    )
    assert actual == brute_force_jaccard_join(dict(enumerate(texts)), 0.5, 2)


def test_matches_pairs_at_threshold_but_not_below(make_docs):
    rng = random.Random(7)
    originals = [[f"w{rng.getrandbits(40)}" for _ in range(104)] for _ in range(400)]
    truncated = [words[: 84 if i < 300 else 83] for i, words in enumerate(originals)]
    texts = [
        *map(" ".join, originals + truncated),
        LONG_TEXT,
        LONG_TEXT[:-9000],
        LONG_TEXT[: len(LONG_TEXT) // 2],
    ]
    match_counts = [n for _, _, n in run_jaccard_join(make_docs(texts))]
    assert sum(match_counts[:300]) >= 0.99 * 300 and not any(match_counts[300:400])
    assert match_counts[800:] == [1, 1, 0]


def test_adds_runs_when_path_depth_exceeds_estimate(spark, monkeypatch):
    batches = []

    def fake_explore(sets, runs, settings):
        batches.append(runs)
        return [sets], [21] * len(runs)

    monkeypatch.setattr(chosen_path, "_explore", fake_explore)
    chosen_path.find_candidate_edges(spark.range(0), JoinSettings())
    n_runs = batches[-1].stop
    assert len(batches) == 2 and batches[1].start == batches[0].stop
    assert (
        miss_probability(JoinSettings(), [21] * n_runs)
        <= 0.01
        < miss_probability(JoinSettings(), [21] * (n_runs - 1))
    )


def test_miss_probability_for_single_split():
    assert miss_probability(JoinSettings(), [1]) == pytest.approx(
        0.75 * 0.2 + 0.25 * 0.2**2, abs=0.001
    )
    with pytest.raises(ValueError):
        JoinSettings(recall=1)


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(8).sample(range(300), 300)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], node) for node in nodes[51:200]),
        (nodes[200], nodes[201]),
    ]
    neighbors = defaultdict(list)
    for node, other in edges:
        neighbors[node].append(other)
        neighbors[other].append(node)
    expected = reference_connected_components(neighbors)
    actual = connected_components(
        spark.createDataFrame(edges + edges, "node long, other long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.items())
    assert local_connected_components(300, *np.array(edges).T).tolist() == [
        expected.get(node, node) for node in range(300)
    ]


def test_iterations_do_not_inflate_plan_size_estimate(spark):
    components_df = connected_components(
        spark.range(100).selectExpr("id AS node", "id + 1 AS other")
    )
    assert components_df.groupBy("component").count().collect() == [(0, 101)]
    assert (
        "KiB"
        in components_df._jdf.queryExecution().optimizedPlan().stats().simpleString()
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    actual = run_jaccard_join(odd_docs)
    assert [row[0] for row in actual] == sorted(
        {row.doc_id for row in odd_docs.collect()} - {None}
    )
    assert [row for row in actual if row[2]] == [
        (0, 0, 3),
        (1, 0, 3),
        (2, 0, 3),
        (3, 0, 3),
        (20, 20, 1),
        (21, 20, 1),
    ]
    expected = Counter(
        row for row in odd_docs.collect() if row.doc_id not in (1, 2, 3, 21)
    )
    assert Counter(drop_near_duplicates(odd_docs).collect()) == expected
    assert run_jaccard_join(no_docs) == []
