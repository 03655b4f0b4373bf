"""Word n-gram shingling: shingle sets, MinHash sketches and exact intersection sizes within a block."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldloom.llm.texts import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    concat_ranges,
    splitmix64_finalize,
    hash_spans,
    split_words,
    hash_strings,
)

# Number of MinHash values per signature. Each is the low two bytes of the minimum hash under one random permutation.
SIGNATURE_LENGTH = 128
SIGNATURE_DTYPE = np.dtype("<u2")
SKETCH_SCHEMA = "digest binary, n_shingles long, signature binary"

_MAX_CELLS_PER_CHUNK = 1 << 21


def hash_shingles(shingle_size: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles, and per-text offsets.

    Texts are lowercased and split on whitespace. A text with fewer words, even an empty one, yields one shingle.
    """
    words, word_offsets = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
    starts = concat_ranges(word_offsets[:-1], shingle_counts)
    offsets = lengths_to_offsets(shingle_counts)
    shingles = hash_spans(
        hash_strings(words),
        starts,
        starts + np.repeat(np.minimum(word_counts, shingle_size), shingle_counts),
    )
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def compute_sketches(shingle_size: int, seed: int, texts: pa.Array) -> pa.Array:
    """Return the digest, size and MinHash signature of each text's shingle set, as ``SKETCH_SCHEMA`` structs."""
    shingles, offsets = hash_shingles(shingle_size, texts)
    hashes32 = shingles.astype(np.uint32)
    multipliers = (
        splitmix64_finalize(
            np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64) + (seed << 32)
        ).astype(np.uint32)
        | 1
    )
    signatures = np.column_stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
            for multiplier in multipliers
        ]
    ).astype(SIGNATURE_DTYPE)
    columns = [
        _compute_digests(shingles, offsets),
        np.diff(offsets),
        _to_binary_array(signatures),
    ]
    return pa.StructArray.from_arrays(columns, ["digest", "n_shingles", "signature"])


def build_shingle_sets(shingle_size: int, texts: pa.Array) -> pa.Array:
    """Return one struct per text with its shingle set's ``digest`` and its hashed ``shingles``."""
    shingles, offsets = hash_shingles(shingle_size, texts)
    columns = [
        _compute_digests(shingles, offsets),
        pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
    ]
    return pa.StructArray.from_arrays(columns, ["digest", "shingles"])


def count_shared_shingles(
    shingles: np.ndarray,
    offsets: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets at ``left_indices`` and those at ``right_indices``.

    Shingles that occur in exactly the same sets are collapsed into one weighted column of a matrix product.
    Near duplicates have few distinct membership patterns, regardless of their length.
    """
    order = np.argsort(shingles)
    n_sets = len(offsets) - 1
    set_indices = offsets_to_parent_indices(offsets)[order]
    sorted_shingles = shingles[order]
    group_starts = np.flatnonzero(
        np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
    )
    membership_hashes = np.add.reduceat(
        splitmix64_finalize(np.arange(1, n_sets + 1, dtype=np.uint64))[set_indices],
        group_starts,
    )
    _, representatives, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )
    starts = group_starts[representatives]
    set_counts = np.diff(group_starts, append=len(sorted_shingles))[representatives]
    intersection_sizes = np.zeros((len(left_indices), len(right_indices)))
    chunk_size = _MAX_CELLS_PER_CHUNK // n_sets + 1
    for chunk_start in range(0, len(weights), chunk_size):
        chunk = slice(chunk_start, chunk_start + chunk_size)
        membership = np.zeros((n_sets, len(weights[chunk])))
        membership[
            set_indices[concat_ranges(starts[chunk], set_counts[chunk])],
            offsets_to_parent_indices(lengths_to_offsets(set_counts[chunk])),
        ] = 1
        intersection_sizes += (membership[left_indices] * weights[chunk]) @ membership[
            right_indices
        ].T
    return intersection_sizes


def _compute_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    halves = [
        np.add.reduceat(values, offsets[:-1])
        for values in (shingles, splitmix64_finalize(shingles))
    ]
    return _to_binary_array(np.column_stack(halves))


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    return pack_binary(
        rows.tobytes(),
        np.arange(len(rows) + 1) * rows.shape[1] * rows.itemsize,
        pa.binary(),
    )
