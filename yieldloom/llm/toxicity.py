"""Toxicity classifier: gradient-boosted trees over dense text features, calibrated with isotonic regression."""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.labels import CALIBRATION_FOLD, sample_labelled_texts
from yieldloom.llm.lexicon import (
    EVIDENCE_LEVELS,
    FAIR,
    STRONG,
    WEAK,
    WORD_SLICE_BYTES,
    Lexicon,
    normalize_words,
    learn_lexicons,
    deobfuscate_words,
    hash_word_terms,
)
from yieldloom.llm.texts import map_texts, split_words
from yieldloom.operators.columns import pack_columns
from yieldloom.session import materialize

THRESHOLD = 0.5
TRAINING_ROWS_PER_TASK = 10_000

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself you're u ur du dich dir dein deine euch tu toi te vous votre tú usted vosotros"
).split()

# Window sizes, in words. Abusive words count as targeted near a second-person pronoun, and as a burst near each other.
SECOND_PERSON_WINDOW_WORDS = 4
BURST_WINDOW_WORDS = 100

FEATURES = (
    *(
        f"{kind}_density_{level}"
        for kind in ("word", "term")
        for level in ("weak", "fair", "strong", "certain")
    ),
    "evidence_density",
    "log_evidence",
    "largest_burst",
    "second_person_rate",
    "aimed_density",
    "second_person_closeness",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_abuse_density",
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    Training uses at most ``max_training_rows`` labelled documents. ``abusive_words`` are added to the
    lexicon regardless of the labels.
    """

    max_training_rows: int = 40_000
    max_lexicon_terms: int = 100_000
    abusive_words: tuple[str, ...] = ()
    n_trees: int = 20
    max_depth: int = 3
    learning_rate: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Predicts the constant ``toxic_share`` if the training labels were missing a class."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the texts in ``docs`` and the ``toxic`` column of ``labels``, joined on ``doc_id``.

    Training features use out-of-fold lexicons to avoid target leakage. One fold is held out from
    tree training for calibration. With no labels, every text scores 0.
    """
    examples_df = materialize(
        sample_labelled_texts(
            docs, labels, "toxic", settings.max_training_rows, settings.seed
        )
    )
    is_train = F.col("fold") != CALIBRATION_FOLD
    n_rows, toxic_share, train_toxic_share, toxic_byte_share = examples_df.agg(
        F.count("*"),
        F.avg("label"),
        F.avg(F.when(is_train, F.col("label"))),
        F.expr(
            "sum(label * octet_length(text)) / greatest(sum(octet_length(text)), 1)"
        ),
    ).first()
    if train_toxic_share in (None, 0, 1):
        return ToxicityModel(toxic_share or 0.0)

    lexicon, out_of_fold_lexicons = learn_lexicons(
        examples_df, toxic_byte_share, settings.max_lexicon_terms
    )
    fold_dfs = (
        examples_df.filter(F.col("fold") == fold).select(
            "doc_id",
            "label",
            "fold",
            _build_feature_vector(
                out_of_fold_lexicon.with_words(settings.abusive_words)
            ),
        )
        for fold, out_of_fold_lexicon in enumerate(out_of_fold_lexicons)
    )
    n_partitions = max(2, n_rows // TRAINING_ROWS_PER_TASK)
    # GBT samples rows to choose split thresholds, so partitioning and row order must be deterministic.
    partitioned_df = reduce(DataFrame.union, fold_dfs).repartitionById(
        n_partitions, F.hash("doc_id")
    )
    features_df = materialize(partitioned_df.sortWithinPartitions("doc_id"))
    gbt_model = GBTClassifier(
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        seed=settings.seed,
    ).fit(features_df.filter(is_train))

    calibration_df = _with_raw_score(gbt_model, features_df.filter(~is_train)).select(
        "raw_score", "label", F.lit(1.0).alias("weight")
    )
    # Anchor the curve with low-weight points at (0, 0) and (1, 1), in case the calibration fold is missing a class.
    anchors_df = docs.sparkSession.range(2, numPartitions=1).select(
        "id", "id", F.lit(0.001)
    )
    isotonic = IsotonicRegression(
        featuresCol="raw_score", weightCol="weight", predictionCol="score"
    )
    calibration_model = isotonic.fit(calibration_df.union(anchors_df))
    return ToxicityModel(
        toxic_share,
        lexicon.with_words(settings.abusive_words),
        gbt_model,
        calibration_model,
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a column with the probability (0 to 1) that the text is toxic. The score depends only on the text."""
    return _score_documents(docs, docs.drop(output_col).columns, model).select(
        "row.*", F.col("score").alias(output_col)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving duplicates and the input columns."""
    return (
        _score_documents(docs, docs.columns, model)
        .filter(F.col("score") < threshold)
        .select("row.*")
    )


def extract_text_features(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    """Compute the ``FEATURES`` of each text. Rates and densities are normalized by word count."""
    words, offsets = split_words(texts)
    encoded_words = words.dictionary_encode()
    distinct_words = encoded_words.dictionary
    word_ids = encoded_words.indices.to_numpy().astype(np.intp)
    normalized = normalize_words(distinct_words)
    deobfuscated = deobfuscate_words(distinct_words)
    term_evidence = lexicon.look_up(hash_word_terms(deobfuscated))
    evidence = term_evidence.max(axis=0)
    is_obfuscated = np.asarray(pc.not_equal(normalized, deobfuscated)) & ~np.asarray(
        pc.utf8_is_digit(normalized)
    )

    def find_positions(word_mask: np.ndarray | pa.Array) -> np.ndarray:
        return np.flatnonzero(np.asarray(word_mask)[word_ids])

    def to_text_indices(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(offsets, positions, "right") - 1

    def compute_rate(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, offsets)) / np.diff(offsets)

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, to_text_indices(positions), values)
        return result

    candidate_positions = find_positions(evidence >= WEAK)
    abuse_positions = find_positions(evidence >= FAIR)
    total_evidence = np.bincount(
        to_text_indices(candidate_positions),
        np.minimum(evidence[word_ids[candidate_positions]] / STRONG, 1) ** 2,
        len(texts),
    )
    burst_ends = np.minimum(
        abuse_positions + BURST_WINDOW_WORDS,
        offsets[to_text_indices(abuse_positions) + 1],
    )
    pronoun_positions = find_positions(
        pc.is_in(deobfuscated, pa.array(SECOND_PERSON_PRONOUNS))
    )
    nearest_pronouns = np.concatenate([[-1], pronoun_positions, [-1]])[
        np.searchsorted(pronoun_positions, abuse_positions) + np.array([[0], [1]])
    ]
    pronoun_distance = np.where(
        to_text_indices(nearest_pronouns) == to_text_indices(abuse_positions),
        np.abs(nearest_pronouns - abuse_positions),
        np.inf,
    ).min(axis=0)
    columns = [
        *(
            compute_rate(find_positions(scores >= level))
            for scores in (term_evidence[0], evidence)
            for level in EVIDENCE_LEVELS
        ),
        total_evidence / np.diff(offsets),
        np.log1p(total_evidence),
        max_per_text(
            abuse_positions,
            np.searchsorted(abuse_positions, burst_ends)
            - np.arange(len(abuse_positions)),
        ),
        compute_rate(pronoun_positions),
        compute_rate(abuse_positions[pronoun_distance <= SECOND_PERSON_WINDOW_WORDS]),
        max_per_text(abuse_positions, 1 / np.maximum(pronoun_distance, 1)),
        compute_rate(
            find_positions(
                pc.and_(
                    pc.utf8_is_upper(distinct_words),
                    pc.greater(pc.utf8_length(normalized), 1),
                )
            )
        ),
        compute_rate(
            find_positions(
                pc.or_(
                    pc.ends_with(distinct_words, "!"), pc.ends_with(distinct_words, "?")
                )
            )
        ),
        compute_rate(
            find_positions(
                pc.less(pc.utf8_length(normalized), pc.utf8_length(distinct_words))
            )
        ),
        compute_rate(find_positions(is_obfuscated)),
        compute_rate(abuse_positions[is_obfuscated[word_ids[abuse_positions]]]),
    ]
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(columns), np.column_stack(columns).ravel()
    )


def _build_feature_vector(lexicon: Lexicon) -> Column:
    features = map_texts(
        partial(extract_text_features, lexicon),
        "array<double>",
        slice_bytes=WORD_SLICE_BYTES,
    )
    return array_to_vector(features).alias("features")


def _with_raw_score(
    gbt_model: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "raw_score", vector_to_array("probability")[1]
    )


def _score_documents(
    docs: DataFrame, passthrough_cols: list[str], model: ToxicityModel
) -> DataFrame:
    """Compute ``score``, nesting ``passthrough_cols`` in a ``row`` struct to avoid collisions with model output columns."""
    row = pack_columns(passthrough_cols).alias("row")
    if model.trees is None:
        return docs.select(row, F.lit(model.toxic_share).alias("score"))
    return model.calibration.transform(
        _with_raw_score(
            model.trees, docs.select(row, _build_feature_vector(model.lexicon))
        )
    )
