"""Random indexing word vectors (Kanerva et al., 2000) and document-level pooling.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of the index vectors of
its neighbours throughout the corpus. Words are hashed into a fixed number of slots, so that every word has
a vector and the table's size does not depend on the corpus. A run of punctuation counts as a word.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.texts import (
    offsets_to_parent_indices,
    iter_slices,
    hash_spans,
    unpack_binary,
    sanitize_text,
)

# Non-zero entries of an index vector.
INDEX_SIGNS = (1, 1, -1, -1)

LAGS = (1, 2)
_WORDS_PER_CHUNK = 4096

_SPACE, _LETTER, _SIGN = range(3)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if byte <= ord(" ")
        else _SIGN if chr(byte) in string.punctuation else _LETTER
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class IndexingSettings:
    """Random indexing settings: vector table shape and context window size, in words on each side."""

    slots: int = 1 << 15
    dimensions: int = 64
    window: int = 2
    seed: int = 42


def generate_index_positions(settings: IndexingSettings) -> np.ndarray:
    """Return the index vector dimension assigned to each of the ``INDEX_SIGNS``, for every slot."""
    draws = np.random.default_rng(settings.seed).random(
        (settings.slots, settings.dimensions), np.float32
    )
    return np.ascontiguousarray(
        draws.argsort(axis=1)[:, : len(INDEX_SIGNS)].T, np.int16
    )


def hash_words_to_slots(texts: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-insensitive hash slot of every word, and each text's offset into that array."""
    data, offsets = unpack_binary(pc.utf8_lower(texts))
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != _SPACE)
    starts = boundaries[word_indices]
    return (hash_spans(data, starts, boundaries[word_indices + 1]) % slots).astype(
        np.intp
    ), np.searchsorted(starts, offsets)


def compute_context_sums(docs: DataFrame, settings: IndexingSettings) -> np.ndarray:
    """Sum each slot's neighbouring index vectors over all documents. The last column is the neighbour count.

    Each task computes partial sums for its partition, which Spark then aggregates.
    """
    names = [f"sum_{i}" for i in range(settings.dimensions + 1)]
    kernel = partial(
        _sum_partition_contexts,
        settings,
        generate_index_positions(settings),
        ["slot", *names],
    )
    slot_totals = (
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(kernel, ", ".join(f"{name} long" for name in ["slot", *names]))
        .groupBy("slot")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toArrow()
    )
    sums = np.zeros((settings.slots, len(names)), np.int64)
    sums[slot_totals["slot"].to_numpy()] = np.column_stack(
        [slot_totals[name].to_numpy() for name in names]
    )
    return sums


def learn_word_vectors(
    docs: DataFrame, settings: IndexingSettings = IndexingSettings()
) -> np.ndarray:
    """Learn a unit vector per slot from its mean-centred context vector plus its own index vector."""
    sums = compute_context_sums(docs, settings)
    contexts = sums[:, :-1]
    neighbour_counts = sums[:, -1:]
    vectors = _l2_normalize(
        contexts
        - neighbour_counts * (contexts.sum(axis=0) / max(neighbour_counts.sum(), 1))
    )
    for sign, positions in zip(INDEX_SIGNS, generate_index_positions(settings)):
        vectors[np.arange(settings.slots), positions] += sign / np.sqrt(
            len(INDEX_SIGNS)
        )
    return _l2_normalize(vectors).astype(np.float32)


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return each text's mean word vector, its L2 norm, the norm expected for random vectors, and the mean
    cosine similarity between words at each of the ``LAGS``. A text with no words has a zero mean vector.
    """
    slots, offsets = hash_words_to_slots(texts, len(vectors))
    sums = np.zeros((len(texts), vectors.shape[1]))
    cosine_sums = np.zeros((len(texts), len(LAGS)))
    for text_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
        for chunk_start in range(start, end, _WORDS_PER_CHUNK):
            chunk = vectors.take(
                slots[
                    chunk_start : min(chunk_start + _WORDS_PER_CHUNK + max(LAGS), end)
                ],
                axis=0,
            )
            sums[text_idx] += np.einsum("ij->j", chunk[:_WORDS_PER_CHUNK])
            for lag_idx, lag in enumerate(LAGS):
                shifted = chunk[lag : lag + _WORDS_PER_CHUNK]
                cosine_sums[text_idx, lag_idx] += np.einsum(
                    "ij,ij", shifted, chunk[: len(shifted)]
                )
    n_words = np.maximum(np.diff(offsets), 1)[:, None]
    means = sums / n_words
    return np.column_stack(
        [means, np.linalg.norm(means, axis=1), n_words**-0.5, cosine_sums / n_words]
    )


def _sum_partition_contexts(
    settings: IndexingSettings,
    positions: np.ndarray,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    width = settings.dimensions + 1
    flat_sums = np.zeros(settings.slots * width, np.int64)
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            slots, offsets = hash_words_to_slots(texts, settings.slots)
            row_offsets = slots * width
            text_indices = offsets_to_parent_indices(offsets)
            entries = [
                *zip(INDEX_SIGNS, positions.take(slots, axis=1)),
                (1, np.full(len(slots), settings.dimensions)),
            ]
            for distance in range(1, settings.window + 1):
                same_text_mask = (
                    text_indices[distance:] == text_indices[:-distance]
                ).astype(np.int64)
                for sign, columns in entries:
                    increments = sign * same_text_mask
                    np.add.at(
                        flat_sums,
                        row_offsets[distance:] + columns[:-distance],
                        increments,
                    )
                    np.add.at(
                        flat_sums,
                        row_offsets[:-distance] + columns[distance:],
                        increments,
                    )
    sums = flat_sums.reshape(settings.slots, width)
    seen_slots = np.flatnonzero(sums[:, -1])
    yield pa.record_batch([seen_slots, *sums[seen_slots].T], names=names)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
