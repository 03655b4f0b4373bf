"""Test toxicity scoring. The insults are synthetic test data."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    INSULTS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    random_text,
    make_toxic_corpus,
)
from yieldloom.llm import queries
from yieldloom.llm.labels import sample_labelled_texts
from yieldloom.llm.lexicon import (
    STRONG,
    WEAK,
    Lexicon,
    deobfuscate_words,
    hash_word_terms,
)
from yieldloom.llm.toxicity import (
    FEATURES,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    extract_text_features,
    with_toxicity,
)

BLOCKLIST_LEXICON = Lexicon(np.zeros(0, np.int64), np.zeros(0)).with_words(
    ["blockhead"]
)


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(
        make_toxic_corpus(), "doc_id long, text string, toxic int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(labelled, labelled, ToxicitySettings(n_trees=4))


def features(*texts):
    return [
        dict(zip(FEATURES, values, strict=True))
        for values in extract_text_features(
            BLOCKLIST_LEXICON, pa.array(texts)
        ).to_pylist()
    ]


def test_extracts_expected_feature_values():
    (actual,) = features("you are a BL0CKHEAD! so they say of that blockhead")
    assert actual["word_density_strong"] == actual["evidence_density"] == 0.2
    assert actual["largest_burst"] == 2
    assert actual["second_person_closeness"] == 1 / 3
    for name in (
        "second_person",
        "capitals",
        "exclamation",
        "punctuation",
        "obfuscation",
    ):
        assert actual[f"{name}_rate"] == 0.1
    assert actual["aimed_density"] == actual["obfuscated_abuse_density"] == 0.1


def test_features_do_not_leak_across_texts_in_batch():
    texts = ["this is for you", "blockhead", "", "blockhead and you"]
    assert features(*texts) == [features(text)[0] for text in texts]


def test_deobfuscates_words():
    normalized = deobfuscate_words(
        pa.array(["1d10t", "I.D.I.O.T.", "idioooot", "(idiot)", "good", ""])
    )
    assert normalized.to_pylist() == ["idiot"] * 4 + ["good", ""]


def test_lexicon_contains_insults_and_their_stems(model):
    evidence = model.lexicon.look_up(
        hash_word_terms(pa.array([*INSULTS, "blockheads", "the"]))
    )
    assert (evidence[0, :4] >= STRONG).all()
    assert evidence[0, 4] == 0 and evidence[1:, 4].min() >= STRONG
    assert evidence[:, 5].max() < WEAK


def test_classifies_unseen_texts(make_docs, model):
    rng = random.Random(9)
    clean_texts = [random_text(rng, 100) for _ in range(20)]
    texts = [
        *clean_texts,
        *(replace_random_words(rng, text, 4, INSULTS) for text in clean_texts),
        replace_random_words(rng, clean_texts[0], 4, ["bl0ckh3ad"]),
    ]
    scores = (
        with_toxicity(make_docs(texts), model)
        .orderBy("doc_id")
        .select("score")
        .collect()
    )
    assert [score >= 0.5 for (score,) in scores] == [False] * 20 + [True] * 21


def test_detects_toxicity_at_end_of_long_text(make_docs, model):
    docs = make_docs([LONG_TEXT, f"{LONG_TEXT} {' '.join(INSULTS * 1500)}"])
    assert [
        row.doc_id for row in drop_toxic(docs, model).select("doc_id").collect()
    ] == [0]


def test_scores_edge_case_rows_and_preserves_columns(odd_docs, no_docs, model):
    scored = with_toxicity(odd_docs, model).collect()
    assert Counter(row[:3] for row in scored) == Counter(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score < 0.5 and row.features == row.prediction == row.row == "mine"
        for row in scored
    )
    assert Counter(drop_toxic(odd_docs, model).collect()) == Counter(odd_docs.collect())
    assert with_toxicity(no_docs, model).count() == 0


def test_single_class_or_empty_training_set_gives_constant_score(
    spark, odd_docs, no_docs
):
    labels = spark.createDataFrame(
        [(20, 1), (20, 0), (0, 1), (1, None), (None, 0), (2, 7)],
        "doc_id long, toxic int",
    )
    for docs, expected in ((odd_docs, 1.0), (no_docs, 0.0)):
        scores = (
            with_toxicity(odd_docs, fit_toxicity(docs, labels))
            .select("score")
            .distinct()
        )
        assert scores.collect() == [(expected,)]


def test_training_sample_size_is_capped(labelled):
    assert (
        sample_labelled_texts(
            labelled.union(labelled), labelled, "toxic", 50, 1
        ).count()
        == 50
    )


def test_classifies_held_out_documents_in_sample_corpus(
    spark, corpus_dir, corpus_texts
):
    rows = queries.toxicity_scores(spark, corpus_dir).collect()
    labels = dict(
        spark.read.parquet(f"{corpus_dir}/labels.parquet")
        .select("doc_id", "toxic")
        .collect()
    )
    assert sorted(row.doc_id for row in rows) == sorted(corpus_texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )
