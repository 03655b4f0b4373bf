"""Sample labelled training data and define holdout splits for evaluating the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.texts import sanitize_text
from yieldloom.operators.ordering import deterministic_sample

FOLDS = 5
CALIBRATION_FOLD = 0


def is_held_out(modulus: int, remainder: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``modulus``, is ``remainder``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % modulus).eqNullSafe(remainder)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return a deterministic uniform sample of up to ``max_rows`` documents: ``doc_id``, ``text``, ``label``, ``fold``.

    Rows with a null id or a label other than 0 or 1 are ignored. Rows are deduplicated by id,
    keeping the highest label and the first text in code point order.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return (
        docs.select("doc_id", "text")
        .join(
            F.broadcast(deterministic_sample(valid_labels, ["doc_id"], max_rows, seed)),
            "doc_id",
        )
        .groupBy("doc_id", "label")
        .agg(F.min(sanitize_text()).alias("text"))
        .withColumn(
            "fold", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(FOLDS)).cast("int")
        )
    )
