"""Test random-indexing word vectors and the quality scores built on them."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, random_text
from yieldloom.llm import quality, queries, word_vectors
from yieldloom.llm.word_vectors import INDEX_SIGNS, IndexingSettings

SMALL_INDEXING_SETTINGS = IndexingSettings(slots=512, dimensions=16)
FAST_QUALITY_SETTINGS = quality.QualitySettings(
    indexing=SMALL_INDEXING_SETTINGS, steps=600
)


def corrupt_text(rng, text):
    """Corrupt text by repeating words or inserting symbols between them."""
    words = text.split()
    return (
        " ".join(word for word in words[::4] for _ in range(4))
        if rng.random() < 0.5
        else " ## ".join(words)
    )


def make_labelled_examples(seed, n_docs):
    rng = random.Random(seed)
    texts = enumerate(random_text(rng, rng.randint(40, 150)) for _ in range(n_docs))
    return [
        (doc_id, text, 1) if doc_id % 3 else (doc_id, corrupt_text(rng, text), 0)
        for doc_id, text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    labelled = spark.createDataFrame(
        make_labelled_examples(1, 300), "doc_id long, text string, quality int"
    )
    return quality.fit_quality(labelled, labelled, FAST_QUALITY_SETTINGS)


def test_context_sums_match_brute_force(make_docs):
    texts = [
        random_text(random.Random(seed), seed) + ", The END!!" * (seed % 2)
        for seed in range(30)
    ]
    index_vectors = np.zeros(
        (SMALL_INDEXING_SETTINGS.slots, SMALL_INDEXING_SETTINGS.dimensions + 1), int
    )
    index_vectors[:, -1] = 1
    for sign, positions in zip(
        INDEX_SIGNS, word_vectors.generate_index_positions(SMALL_INDEXING_SETTINGS)
    ):
        index_vectors[np.arange(SMALL_INDEXING_SETTINGS.slots), positions] = sign
    expected = np.zeros_like(index_vectors)
    for text in texts:
        slots = word_vectors.hash_words_to_slots(
            pa.array([text]), SMALL_INDEXING_SETTINGS.slots
        )[0]
        for i, slot in enumerate(slots):
            expected[slot] += sum(
                index_vectors[context_slot]
                for j, context_slot in enumerate(slots)
                if 0 < abs(j - i) <= SMALL_INDEXING_SETTINGS.window
            )
    assert (
        word_vectors.compute_context_sums(make_docs(texts), SMALL_INDEXING_SETTINGS)
        == expected
    ).all()


def test_words_in_similar_contexts_have_similar_vectors(make_docs):
    texts = [
        "a small cat sleeps here",
        "a small dog sleeps here",
        "heavy autumn rain fell today",
    ] * 20
    settings = IndexingSettings(slots=4096)
    slots = word_vectors.hash_words_to_slots(
        pa.array(["Cat dog rain"]), settings.slots
    )[0]
    cat, dog, rain = word_vectors.learn_word_vectors(make_docs(texts), settings)[slots]
    assert cat @ dog > 0.3 > cat @ rain


def test_pooling_uses_all_words_of_long_text():
    vectors = np.random.default_rng(0).normal(size=(64, 8))
    embeddings = vectors[word_vectors.hash_words_to_slots(pa.array([LONG_TEXT]), 64)[0]]
    cosines = [
        (embeddings[lag:] * embeddings[:-lag]).sum() / len(embeddings) for lag in (1, 2)
    ]
    expected = [
        *embeddings.mean(axis=0),
        np.linalg.norm(embeddings.mean(axis=0)),
        len(embeddings) ** -0.5,
        *cosines,
    ]
    assert np.allclose(
        word_vectors.pool_word_vectors(vectors, pa.array(["", LONG_TEXT])),
        [[0] * 9 + [1, 0, 0], expected],
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20, 5))
    y = rng.integers(2, size=20)
    layers = [rng.normal(size=shape) for shape in ((5, 4), 4, 4, 1)]
    deltas = [1e-6 * rng.normal(size=layer.shape) for layer in layers]

    def compute_loss(sign):
        perturbed = [layer + sign * delta for layer, delta in zip(layers, deltas)]
        logits = quality.forward(perturbed, x)[1]
        return (np.logaddexp(0, logits) - y * logits).mean() + 0.05 * sum(
            (perturbed[i] ** 2).sum() for i in (0, 2)
        )

    directional_derivative = sum(
        (grad * delta).sum()
        for grad, delta in zip(quality.gradients(layers, x, y, 0.1), deltas)
    )
    assert directional_derivative == pytest.approx(
        (compute_loss(1) - compute_loss(-1)) / 2, rel=1e-4
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    y = (rng.random(len(logits)) < quality.sigmoid(logits)).astype(int)
    assert quality.fit_temperature(3 * logits, y) == pytest.approx(3, rel=0.1)


def test_classifies_unseen_texts(spark, model):
    unseen_docs = spark.createDataFrame(
        make_labelled_examples(2, 100), "doc_id long, text string, quality int"
    )
    assert (
        sum(
            (row.score >= 0.7) == row.quality
            for row in quality.with_quality(unseen_docs, model).collect()
        )
        >= 98
    )


def test_scores_edge_case_rows_and_preserves_columns(odd_docs, no_docs, model):
    scored = quality.with_quality(odd_docs, model).collect()
    assert Counter(row[:3] for row in scored) == Counter(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {row.text or "" for row in scored}
    )
    assert quality.with_quality(no_docs, model).count() == 0


def test_single_class_or_empty_training_set_gives_constant_score(
    spark, odd_docs, no_docs
):
    labels = spark.createDataFrame(
        [(20, 0), (0, 0), (1, None), (None, 1)], "doc_id long, quality int"
    )
    for docs, expected in ((odd_docs, 0.0), (no_docs, 1.0)):
        scores = (
            quality.with_quality(
                odd_docs, quality.fit_quality(docs, labels, FAST_QUALITY_SETTINGS)
            )
            .select("score")
            .distinct()
        )
        assert scores.collect() == [(expected,)]


def test_classifies_held_out_documents_in_sample_corpus(
    spark, corpus_dir, corpus_texts
):
    rows = queries.quality_scores(spark, corpus_dir).collect()
    labels = dict(
        spark.read.parquet(f"{corpus_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    assert sorted(row.doc_id for row in rows) == sorted(corpus_texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert (
        np.mean(
            [
                labels[row.doc_id] == row.predicted
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        >= 0.97
    )
