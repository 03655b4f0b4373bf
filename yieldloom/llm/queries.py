"""Queries that run each operator with its default settings on the full tables of a corpus directory.

The directory contains ``documents.parquet`` (doc_id, text, source), ``labels.parquet`` (doc_id, quality, toxic)
and ``pages.parquet`` (page_id, url, html).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.llm import quality, toxicity
from yieldloom.llm.byte_bpe import TextEncoder
from yieldloom.llm.exact_dedup import exact_duplicates
from yieldloom.llm.jaccard_join import jaccard_join
from yieldloom.llm.labels import is_held_out
from yieldloom.llm.main_text import with_main_text
from yieldloom.llm.mixing import MixtureTable, tempered_mixture, with_schedule
from yieldloom.llm.pieces import with_pieces
from yieldloom.llm.token_counts import with_token_count
from yieldloom.llm.token_files import read_token_files, write_token_files
from yieldloom.llm.unigram import UnigramModel
from yieldloom.operators.partitioning import repartition_if_small
from yieldloom.session import new_scratch_path
from yieldloom.sources.raw import RawTables

# (modulus, remainder) of the document ids whose labels are held out from each classifier's training set.
TOXICITY_HOLD_OUT = (5, 0)
QUALITY_HOLD_OUT = (4, 2)

# Minimum fraction of documents that must remain in the mixture after rebalancing the sources.
MIN_MIXED_SHARE = 0.75


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is small."""
    return repartition_if_small(
        RawTables(spark, corpus_dir).as_delivered("documents"), "doc_id"
    )


def train_toxicity_model(
    spark: SparkSession, corpus_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus, excluding the held-out labels."""
    return _fit_on_train_split(
        toxicity.fit_toxicity, spark, corpus_dir, is_held_out(*TOXICITY_HOLD_OUT)
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    scored_df = toxicity.with_toxicity(
        read_documents(spark, corpus_dir).select("doc_id", "text"),
        train_toxicity_model(spark, corpus_dir),
    )
    return _select_predictions(
        scored_df, is_held_out(*TOXICITY_HOLD_OUT), toxicity.THRESHOLD
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    held_out = is_held_out(*QUALITY_HOLD_OUT)
    model = _fit_on_train_split(quality.fit_quality, spark, corpus_dir, held_out)
    return _select_predictions(
        quality.with_quality(read_documents(spark, corpus_dir), model),
        held_out,
        quality.THRESHOLD,
    )


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's unigram token count."""
    return with_token_count(
        read_documents(spark, corpus_dir), UnigramModel.load()
    ).select("doc_id", "n_tokens")


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return exact_duplicates(read_documents(spark, corpus_dir))


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_join(read_documents(spark, corpus_dir))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's extracted main text and its length in characters."""
    pages_df = repartition_if_small(
        RawTables(spark, corpus_dir).as_delivered("pages"), "page_id"
    )
    return with_main_text(pages_df).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def corpus_mixture(docs: DataFrame) -> MixtureTable:
    """Compute the target mixture weight of each source in ``docs``."""
    return tempered_mixture(docs, min_kept=MIN_MIXED_SHARE)


def source_schedule(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's position in a mixture schedule that rebalances the sources."""
    docs = (
        RawTables(spark, corpus_dir)
        .as_delivered("documents")
        .select("doc_id", "source")
    )
    return with_schedule(docs, corpus_mixture(docs))


def sentence_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's piece ids and whether they decode back to the original text."""
    encoded_df = with_pieces(read_documents(spark, corpus_dir), UnigramModel.load())
    return encoded_df.select("doc_id", "piece_ids", "n_pieces", "round_trip")


def token_file_contents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back and return each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(read_documents(spark, corpus_dir), output_dir, TextEncoder())
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _fit_on_train_split(
    fit: Callable, spark: SparkSession, corpus_dir: str, held_out: Column
):
    return fit(
        read_documents(spark, corpus_dir),
        RawTables(spark, corpus_dir).as_delivered("labels").filter(~held_out),
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
