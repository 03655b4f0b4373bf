"""Document fingerprints based on locally consistent parsing (Sahinalp and Vishkin, 1994).

Deterministic coin tossing splits a text into short phrases, using only a few symbols around each boundary.
Each phrase is hashed, and the hashes are parsed recursively until a single root remains. A passage therefore
yields the same phrases regardless of its position, except for a few at either end of each level.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.functions import ColumnOrName
from yieldloom.llm.texts import (
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    iter_slices,
    hash_spans,
    unpack_binary,
    sanitize_text,
)

# Four rounds reduce 64-bit hashes to six labels while keeping adjacent labels distinct.
COIN_TOSSING_ROUNDS = 4

# A fingerprint is the text's root hash, followed by two bytes of the minimum phrase hash in each bin.
# First-level phrases are excluded: they average under three bytes, so all texts share them.
ROOT_BYTES = 8
BINS = 64
FIRST_SKETCHED_LEVEL = 2


def fingerprint(text: ColumnOrName = "text") -> Column:
    """Return a deterministic, fixed-length hex fingerprint of the text. Empty or null text yields all zeros."""
    return map_texts(_compute_fingerprints, "string", text)


def with_fingerprint(docs: DataFrame, output_col: str = "fingerprint") -> DataFrame:
    """Add a column containing the ``fingerprint`` of the text."""
    return docs.withColumn(output_col, fingerprint())


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    The result is between 0 and 1. It is 1 for identical texts, even empty ones, and null if either fingerprint is null.
    """

    def estimate_similarity(pair: Column) -> Column:
        def get_bin(side: str, pos: Column) -> Column:
            return F.substring(pair[side], pos, F.lit(2))

        bin_positions = F.lit(list(range(ROOT_BYTES + 1, ROOT_BYTES + 2 * BINS, 2)))
        matching_bins = F.filter(
            bin_positions, lambda pos: get_bin("left", pos) == get_bin("right", pos)
        )
        n_empty = F.size(
            F.filter(matching_bins, lambda pos: get_bin("left", pos) == F.lit(bytes(2)))
        )
        similarity = F.coalesce(
            F.try_divide(F.size(matching_bins) - n_empty, BINS - n_empty), F.lit(1.0)
        )
        return F.when(pair["left"].isNotNull() & pair["right"].isNotNull(), similarity)

    # Wrap the pair in a single-element array so Spark decodes each fingerprint once rather than once per bin.
    return F.transform(
        F.array(F.struct(F.unhex(left).alias("left"), F.unhex(right).alias("right"))),
        estimate_similarity,
    )[0]


def extract_phrases(docs: DataFrame, min_level: int = 1) -> DataFrame:
    """Return ``doc_id``, ``level``, ``start``, ``end`` and ``name`` for each phrase at ``min_level`` or above.

    ``start`` and ``end`` are zero-based UTF-8 byte offsets. ``name`` is the phrase hash; join on it at higher
    levels to find shared passages. Empty or null text yields no phrases, duplicate rows yield duplicate phrases,
    and other columns are ignored.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for texts in iter_slices(batch["text"]):
                for level, text_indices, starts, ends, hashes in _parse_phrases(texts):
                    if level >= min_level:
                        levels = np.full(len(text_indices), level, np.int32)
                        columns = [
                            ids.take(text_indices),
                            levels,
                            starts,
                            ends,
                            hashes.view(np.int64),
                        ]
                        yield pa.record_batch(
                            columns, names=["doc_id", "level", "start", "end", "name"]
                        )
                ids = ids[len(texts) :]

    sanitized_docs = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return sanitized_docs.mapInArrow(
        parse_batches, "doc_id long, level int, start long, end long, name long"
    )


def _phrase_starts(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return phrase start offsets: ``text_starts`` plus the local maxima of the coin tossing labels.

    A run of equal symbols is treated as one symbol. Each phrase has at least two symbols, unless its text has only one.
    """
    is_run_start = symbols != np.roll(symbols, 1)
    is_run_start[text_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    labels = symbols[run_starts]
    text_starts = np.searchsorted(run_starts, text_starts)
    for _ in range(COIN_TOSSING_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    is_start = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    is_start[text_starts - 1] = is_start[(text_starts + 1) % len(run_starts)] = False
    is_start[text_starts] = True
    return run_starts.compress(is_start)


def _parse_phrases(
    texts: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Parse all texts level by level, yielding the level and its phrases' text indices, starts, ends and hashes."""
    symbols, text_offsets = unpack_binary(texts)
    active_texts = np.flatnonzero(np.diff(text_offsets))
    text_starts = text_offsets[active_texts]
    byte_starts = None
    for level in count(1):
        if len(active_texts) == 0:
            return
        boundaries = _phrase_starts(symbols, text_starts)
        hashes = hash_spans(
            symbols, boundaries, np.append(boundaries[1:], len(symbols))
        )
        offsets = np.append(np.searchsorted(boundaries, text_starts), len(boundaries))
        text_indices = active_texts[offsets_to_parent_indices(offsets)]
        byte_starts = (
            boundaries - text_offsets[text_indices]
            if byte_starts is None
            else byte_starts[boundaries]
        )
        byte_ends = np.roll(byte_starts, -1)
        byte_ends[offsets[1:] - 1] = np.diff(text_offsets)[active_texts]
        yield level, text_indices, byte_starts, byte_ends, hashes
        n_phrases = np.diff(offsets)
        root_indices = offsets[:-1][n_phrases == 1]
        symbols = np.delete(hashes, root_indices)
        byte_starts = np.delete(byte_starts, root_indices)
        active_texts = active_texts[n_phrases > 1]
        text_starts = lengths_to_offsets(n_phrases[n_phrases > 1])[:-1]


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    empty_bin = np.iinfo(np.uint64).max
    root_hashes = np.zeros(len(texts), np.uint64)
    min_hashes = np.full(len(texts) * BINS, empty_bin, np.uint64)

    def update_sketch(text_indices: np.ndarray, hashes: np.ndarray) -> None:
        np.minimum.at(
            min_hashes, text_indices * BINS + (hashes & BINS - 1).view(np.int64), hashes
        )

    for level, text_indices, _, _, hashes in _parse_phrases(texts):
        last_phrases = np.flatnonzero(
            np.append(text_indices[1:] != text_indices[:-1], True)
        )
        root_hashes[text_indices[last_phrases]] = hashes[last_phrases]
        if level >= FIRST_SKETCHED_LEVEL:
            update_sketch(text_indices, hashes)
    update_sketch(np.flatnonzero(root_hashes), root_hashes[root_hashes > 0])
    bin_values = (
        np.where(min_hashes == empty_bin, 0, min_hashes // BINS % 0xFFFF + 1)
        .astype(">u2")
        .reshape(len(texts), BINS)
    )
    rows = np.hstack(
        [root_hashes.astype(">u8")[:, None].view(np.uint8), bin_values.view(np.uint8)]
    )
    return pack_binary(
        rows.tobytes().hex().encode(),
        np.arange(len(texts) + 1) * 2 * rows.shape[1],
        pa.string(),
    )
