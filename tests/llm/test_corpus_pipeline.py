"""End-to-end tests for the corpus pipeline, with each stage consuming the previous stage's output."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from yieldloom.llm.pieces import with_decoded_text
from yieldloom.llm.queries import corpus_mixture
from yieldloom.session import store


def collect_texts_by_id(docs):
    return dict(docs.select("doc_id", "text").collect())


def run_pipeline(spark, input_dir, docs, labels):
    docs.write.parquet(str(input_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(input_dir / "labels.parquet")
    )
    return corpus_pipeline.run(spark, str(input_dir)).collect()


def test_each_stage_produces_expected_output(spark, corpus_dir, unigram_model):
    results = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for stage_name, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], corpus_dir), stage_name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, non_toxic, exact_deduped, near_deduped, mixed = map(
        collect_texts_by_id, results[:-1]
    )
    assert (
        raw.items()
        > non_toxic.items()
        > exact_deduped.items()
        > near_deduped.items()
        > mixed.items()
    )

    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet").collect()
    outcome_counts = Counter((row.toxic, row.doc_id in non_toxic) for row in labels)
    assert (
        outcome_counts[1, False] >= 9 * outcome_counts[1, True]
        and outcome_counts[0, True] >= 50 * outcome_counts[0, False]
    )
    assert set(exact_deduped) == set(
        {
            " ".join(non_toxic[doc_id].split()): doc_id
            for doc_id in sorted(non_toxic, reverse=True)
        }.values()
    )
    assert set(near_deduped) == {
        class_id for _, class_id, _ in brute_force_jaccard_join(exact_deduped)
    }

    mixture = corpus_mixture(results[3])
    source_counts = dict(results[4].groupBy("source").count().collect())
    weights = dict(mixture.weights.collect())
    for source, weight in weights.items():
        assert (
            abs(source_counts[source] - len(mixed) * weight / sum(weights.values()))
            < 2 * mixture.block_rows
        )
    assert collect_texts_by_id(with_decoded_text(results[-1], unigram_model)) == mixed


def test_handles_edge_case_rows(spark, odd_docs, tmp_path):
    rows = run_pipeline(spark, tmp_path, odd_docs, [(None, 1), (4, None), (5, 0)])
    assert rows and all(
        row.round_trip and row.score == row.row == row.selected == "mine"
        for row in rows
    )
    assert not {row.doc_id for row in rows} & {1, 2, 3, 21}
    assert len({tuple(row.piece_ids) for row in rows}) == len(rows)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, make_docs, tmp_path, monkeypatch
):
    def run_with_filters(first_filter, second_filter):
        stages = [
            ("first", lambda _, docs, __: docs.filter(first_filter)),
            ("second", lambda _, docs, __: docs.filter(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))

    make_docs("abcd").write.parquet(str(tmp_path / "documents.parquet"))
    failing_filter = "assert_true(doc_id != 2, 'stopped') IS NULL"
    with pytest.raises(PySparkException, match="stopped"):
        run_with_filters("doc_id > 0", failing_filter)
    assert collect_texts_by_id(run_with_filters(failing_filter, "doc_id < 3")) == {
        1: "b",
        2: "c",
    }


def test_empty_corpus_returns_no_rows(spark, no_docs, tmp_path):
    assert run_pipeline(spark, tmp_path, no_docs, []) == []
