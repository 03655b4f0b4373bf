"""Text quality classifier: a two-layer network over pooled word vectors, calibrated with temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.labels import CALIBRATION_FOLD, sample_labelled_texts
from yieldloom.llm.texts import map_texts
from yieldloom.llm.word_vectors import (
    IndexingSettings,
    learn_word_vectors,
    pool_word_vectors,
)

THRESHOLD = 0.7
TEMPERATURES = np.geomspace(0.1, 10, 201)

# Decay rates of Adam's first and second moments.
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.999

Layers = list[np.ndarray]


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality model.

    Word vectors are learned from all documents. The network is trained on the driver, using the pooled
    vectors of at most ``max_training_rows`` labelled documents.
    """

    indexing: IndexingSettings = IndexingSettings()
    max_training_rows: int = 40_000
    hidden_units: int = 32
    steps: int = 3000
    batch_rows: int = 128
    learning_rate: float = 0.01
    weight_decay: float = 0.0002
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model. Predicts the constant ``good_share`` if the training labels were missing a class."""

    good_share: float
    vectors: np.ndarray | None = None
    layers: Layers | None = None
    temperature: float = 1.0


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a model on the texts in ``docs`` and the ``quality`` column of ``labels``, joined on ``doc_id``.

    One fold is held out from training to fit the temperature. With no labels, every text scores 1.
    """
    vectors = learn_word_vectors(docs, settings.indexing)
    pooled_vectors = map_texts(
        lambda texts: pa.array(
            list(pool_word_vectors(vectors, texts).astype(np.float32))
        ),
        "array<float>",
    )
    examples = (
        sample_labelled_texts(
            docs, labels, "quality", settings.max_training_rows, settings.seed
        )
        .select("doc_id", "label", "fold", pooled_vectors.alias("inputs"))
        .toArrow()
        .sort_by("doc_id")
    )
    y = examples["label"].to_numpy()
    is_calibration = examples["fold"].to_numpy() == CALIBRATION_FOLD
    good_share = float(y.mean()) if len(y) else 1.0
    if len(set(y[~is_calibration])) < 2:
        return QualityModel(good_share)
    x = examples["inputs"].combine_chunks().flatten().to_numpy().reshape(len(y), -1)
    layers = train_network(x[~is_calibration], y[~is_calibration], settings)
    return QualityModel(
        good_share,
        vectors,
        layers,
        fit_temperature(forward(layers, x[is_calibration])[1], y[is_calibration]),
    )


def with_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add a column with the probability (0 to 1) that the text is high quality. The score depends only on the text."""
    if model.layers is None:
        return docs.withColumn(output_col, F.lit(model.good_share))

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                forward(model.layers, pool_word_vectors(model.vectors, texts))[1]
                / model.temperature
            )
        )

    return docs.withColumn(output_col, map_texts(score_texts, "double"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def forward(layers: Layers, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's hidden activations and logit. Results do not depend on the other rows in the batch."""
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(np.einsum("ij,jk", x, hidden_weights) + hidden_bias, 0)
    return hidden, (hidden * output_weights).sum(axis=1) + output_bias


def gradients(
    layers: Layers, x: np.ndarray, y: np.ndarray, weight_decay: float
) -> Layers:
    """Compute gradients of the mean cross-entropy plus the L2 penalty ``weight_decay / 2 * sum(weights ** 2)``."""
    hidden_weights, _, output_weights, _ = layers
    hidden, logits = forward(layers, x)
    logit_grads = (sigmoid(logits) - y) / len(y)
    hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
    return [
        np.einsum("ij,ik", x, hidden_grads) + weight_decay * hidden_weights,
        hidden_grads.sum(axis=0),
        logit_grads @ hidden + weight_decay * output_weights,
        logit_grads.sum(keepdims=True),
    ]


def train_network(x: np.ndarray, y: np.ndarray, settings: QualitySettings) -> Layers:
    """Train both layers with Adam on random mini-batches, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(settings.seed)
    n_hidden = settings.hidden_units
    layers = [
        rng.normal(0, 0.1, (x.shape[1], n_hidden)),
        np.zeros(n_hidden),
        rng.normal(0, 0.1, n_hidden),
        np.zeros(1),
    ]
    moments = [(np.zeros_like(layer), np.zeros_like(layer)) for layer in layers]
    for step in range(1, settings.steps + 1):
        batch_indices = rng.integers(len(y), size=settings.batch_rows)
        step_size = settings.learning_rate * (1 - step / settings.steps)
        step_size *= np.sqrt(1 - _SCALE_MEMORY**step) / (1 - _MOMENTUM**step)
        grads = gradients(
            layers, x[batch_indices], y[batch_indices], settings.weight_decay
        )
        for layer, grad, (first_moment, second_moment) in zip(layers, grads, moments):
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SCALE_MEMORY) * (grad**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return layers


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy, or 1 if either class is missing.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on perfectly separable data.
    """
    n_positive = int(y.sum())
    n_negative = int((1 - y).sum())
    if not n_positive or not n_negative:
        return 1.0
    targets = np.where(y, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2))
    losses = [
        (np.logaddexp(0, logits / temperature) - targets * logits / temperature).sum()
        for temperature in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])
