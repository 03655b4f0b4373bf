"""Prepare training data from raw documents: filter toxic text, deduplicate, rebalance sources, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from yieldloom.llm import queries
from yieldloom.llm.exact_dedup import drop_exact_duplicates
from yieldloom.llm.jaccard_join import drop_near_duplicates
from yieldloom.llm.mixing import mix_sources
from yieldloom.llm.pieces import with_pieces
from yieldloom.llm.toxicity import drop_toxic
from yieldloom.llm.unigram import UnigramModel
from yieldloom.session import new_scratch_path
from yieldloom.sources import files

log = logging.getLogger(__name__)


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first document in each group."""
    return drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def rebalance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using weights that rebalance the corpus, downsampling the larger sources."""
    return mix_sources(docs, queries.corpus_mixture(docs))


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with piece IDs, checked by round-trip decoding."""
    return with_pieces(docs, UnigramModel.load()).drop("text")


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("exact_dedup", deduplicate_exact),
    ("jaccard_join", deduplicate_near),
    ("source_mixing", rebalance_sources),
    ("sentencepiece", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage writes Parquet output that the next stage reads.

    Outputs are deleted when the application exits unless ``output_dir`` is set. An interrupted run resumes after
    the last completed stage in ``output_dir``, so use a separate directory for each input. Nothing is overwritten:
    each attempt writes a new table, and the ``<stage>.finished`` marker file records which one completed.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_documents(spark, sf_dir)
    for stage_name, stage in STAGES:
        marker_path = f"{base_dir}/{stage_name}.finished"
        if not (table_name := files.read_text(spark, marker_path)):
            table_name = files.generate_unique_name(stage_name)
            stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{table_name}")
            files.write_text(spark, marker_path, table_name)
        log.info("The result of stage %s is in %s/%s", stage_name, base_dir, table_name)
        docs = spark.read.parquet(f"{base_dir}/{table_name}")
    return docs
