"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, DOCS_SCHEMA, EDGE_CASE_ROWS
from yieldloom.llm.unigram import UnigramModel


@pytest.fixture(scope="session")
def make_docs(spark):
    def _make_docs(texts, session=spark):
        return session.createDataFrame(
            [(doc_id, text, "web") for doc_id, text in enumerate(texts)], DOCS_SCHEMA
        )

    return _make_docs


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(EDGE_CASE_ROWS, DOCS_SCHEMA).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(spark, corpus_dir) -> dict[int, str]:
    return dict(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="session")
def unigram_model() -> UnigramModel:
    return UnigramModel.load()
