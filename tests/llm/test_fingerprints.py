"""Tests for locally consistent parsing and the fingerprints derived from it."""

import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    random_text,
)
from yieldloom.llm.fingerprints import (
    COIN_TOSSING_ROUNDS,
    fingerprint,
    fingerprint_similarity,
    extract_phrases,
    with_fingerprint,
)


def reference_first_level_boundaries(data: bytes) -> list[int]:
    """Compute first-level phrase boundaries with a non-vectorized implementation of deterministic coin tossing."""
    run_starts = [next(run) for _, run in groupby(range(len(data)), data.__getitem__)]
    labels = [data[start] for start in run_starts]
    for _ in range(COIN_TOSSING_ROUNDS):
        bits = [0] + [
            next(bit for bit in range(8) if (previous ^ current) >> bit & 1)
            for previous, current in pairwise(labels)
        ]
        labels = [2 * bit + (label >> bit & 1) for bit, label in zip(bits, labels)]
    assert max(labels) < 6
    return [0] + [
        run_starts[i]
        for i in range(2, len(run_starts) - 1)
        if labels[i - 1] < labels[i] > labels[i + 1]
    ]


def compare_fingerprints(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string").withColumns(
        {name: fingerprint(name) for name in "ab"}
    )
    return [
        tuple(row)
        for row in df.select(fingerprint_similarity("a", "b"), df.a == df.b).collect()
    ]


def test_each_level_covers_text_and_merges_lower_level_phrases(make_docs):
    texts = [
        random_text(random.Random(seed), 5 * seed + 1) + "!" * seed
        for seed in range(30)
    ]
    phrases_by_level = defaultdict(list)
    for row in sorted(extract_phrases(make_docs(texts)).collect()):
        phrases_by_level[row.doc_id, row.level].append(row)
    for (doc_id, level), rows in phrases_by_level.items():
        data = texts[doc_id].encode()
        starts = [row.start for row in rows]
        assert [0] + [row.end for row in rows] == starts + [len(data)]
        assert (len(rows) == 1) == ((doc_id, level + 1) not in phrases_by_level)
        if level == 1:
            assert starts == reference_first_level_boundaries(data)
        else:
            lower_level_starts = {
                row.start for row in phrases_by_level[doc_id, level - 1]
            }
            assert set(starts) <= lower_level_starts and 2 * len(starts) <= len(
                lower_level_starts
            )


def test_interior_phrases_are_shift_invariant(make_docs):
    rng = random.Random(4)
    passage = random_text(rng, 1500)
    prefixes = [random_text(rng, 20)[:length] for length in range(12)]
    interior_phrases = defaultdict(set)
    for row in extract_phrases(
        make_docs([prefix + passage + random_text(rng, 9) for prefix in prefixes]),
        min_level=2,
    ).collect():
        start = row.start - len(prefixes[row.doc_id].encode())
        if row.level <= 4 and 600 < start < len(passage) - 600:
            interior_phrases[row.doc_id].add((row.level, start, row.name))
    assert len(interior_phrases[0]) > 1000 and all(
        interior_phrases[doc_id] == interior_phrases[0] for doc_id in range(12)
    )


def test_similarity_decreases_as_texts_diverge(spark):
    rng = random.Random(5)
    text = random_text(rng, 600)
    unrelated_text = " ".join(f"{rng.getrandbits(24):x}" for _ in range(600))
    midpoint = len(text) // 2
    variants = [
        text,
        "shifted " + replace_random_words(rng, text, 3),
        text[:midpoint] + unrelated_text[:midpoint],
        unrelated_text,
    ]
    identical, edited, half_shared, unrelated = (
        similarity
        for similarity, _ in compare_fingerprints(
            spark, [(text, variant) for variant in variants]
        )
    )
    assert (
        identical == 1
        and edited > 0.85
        and half_shared == pytest.approx(1 / 3, abs=0.15)
        and unrelated < 0.05
    )


def test_last_character_of_long_text_changes_fingerprint(spark):
    pairs = [
        (LONG_TEXT + ".", LONG_TEXT + "?"),
        (None, ""),
        ("", "a"),
        ("a", "b"),
        ("aaaa", "aaaaa"),
    ]
    (similarity, is_equal), *other_results = compare_fingerprints(spark, pairs)
    assert similarity > 0.9 and not is_equal
    assert other_results == [(1, True), (0, False), (0, False), (0, False)]


def test_handles_edge_case_rows(odd_docs, no_docs):
    rows = with_fingerprint(odd_docs).collect()
    assert Counter(row[:3] for row in rows) == Counter(EDGE_CASE_ROWS) and all(
        row.row == "mine" for row in rows
    )
    assert Counter(with_fingerprint(odd_docs.coalesce(1)).collect()) == Counter(rows)
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})
    assert set(dict(pairs)[""]) == {"0"}
    assert (
        odd_docs.filter("text IS NULL")
        .select(fingerprint_similarity("text", fingerprint()))
        .first()[0]
        is None
    )
    assert extract_phrases(odd_docs).filter("doc_id IN (0, 1)").count() == 0
    assert with_fingerprint(no_docs).count() == extract_phrases(no_docs).count() == 0
