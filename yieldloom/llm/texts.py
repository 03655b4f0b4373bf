"""Arrow UDF helpers that pass text to NumPy in size-bounded slices, and array utilities shared by the operators."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from yieldloom.functions import ColumnOrName, as_column

# The default slice size fits in the CPU cache. Kernels that do their work once per distinct word benefit from larger slices.
SLICE_BYTES = 1 << 19
LARGE_SLICE_BYTES = 1 << 23
_ROW_BYTES = 64

_HASH_BASE = 0x9E3779B97F4A7C15


def sanitize_text(text_col: ColumnOrName = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(as_column(text_col).cast("string")), F.lit(""))


def map_values(
    kernel: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    slice_bytes: int,
) -> Column:
    """Apply ``kernel`` to slices of a non-null string or binary column. It must return one result per value."""

    @F.arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_slices(batch, slice_bytes))
        # Python workers are reused across tasks and would otherwise retain their peak memory in later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return apply_kernel(values)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: ColumnOrName = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Sanitize a text column and apply ``kernel`` to it in slices. The kernel must return one result per text."""
    return map_values(kernel, sanitize_text(text_col), return_type, slice_bytes)


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``slice_bytes``, excluding each slice's last value. Values are never split."""
    byte_offsets = unpack_binary(values)[1][:-1] + _ROW_BYTES * np.arange(len(values))
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // slice_bytes, prepend=-1)
    ).tolist()
    return (
        values[start:stop] for start, stop in pairwise([*slice_starts, len(values)])
    )


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the ``n + 1`` offsets delimiting its values."""
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(
    data: np.ndarray | bytes, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. This is the inverse of ``unpack_binary``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive ranges to their start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and return the flattened words and per-text offsets. A blank text yields one empty word."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    return word_lists.values, word_lists.offsets.to_numpy().astype(np.int64)


def split_segments(
    texts: pa.Array,
    can_split: np.ndarray,
    map_bytes: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts wherever ``can_split[a, b]`` is true, with ``a`` and ``b`` being adjacent bytes after ``map_bytes``.

    Returns the flattened, dictionary-encoded segments and per-text offsets.
    """
    data, offsets = unpack_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    mapped_bytes = map_bytes(data)
    for start in range(0, len(data), SLICE_BYTES):
        chunk = mapped_bytes[start : start + SLICE_BYTES + 1].astype(np.uint16)
        is_boundary[start + 1 : start + len(chunk)] = can_split.take(
            chunk[:-1] << 8 | chunk[1:]
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary(
        data, boundaries, pa.string()
    ).dictionary_encode(), np.searchsorted(boundaries, offsets)


class MemoizedKernel:
    """Apply a kernel to distinct strings, caching new results until the cached keys reach ``LARGE_SLICE_BYTES``.

    Frequent words tend to appear early, so most are computed only once per task.
    """

    def __init__(self, kernel: Callable[[pa.Array], pa.Array], kind: pa.DataType):
        self.kernel = kernel
        self.known = pa.array([], pa.string())
        self.results = pa.array([], kind)

    def __call__(self, distinct_keys: pa.Array) -> pa.Array:
        indices = pc.index_in(distinct_keys, self.known).fill_null(-1).to_numpy().copy()
        cache_misses = distinct_keys.filter(indices < 0)
        indices[indices < 0] = len(self.known) + np.arange(len(cache_misses))
        results = pa.concat_arrays(
            [self.results, *map(self.kernel, iter_slices(cache_misses))]
        )
        if self.known.nbytes < LARGE_SLICE_BYTES:
            self.known, self.results = (
                pa.concat_arrays([self.known, cache_misses]),
                results,
            )
        return results.take(indices)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer (Steele et al., 2014)."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each span of unsigned ``symbols``."""
    powers = np.full(len(symbols) + 1, _HASH_BASE, np.uint64).cumprod()
    prefix_sums = np.zeros(len(powers), np.uint64)
    np.cumsum(symbols * powers[:-1], out=prefix_sums[1:])
    # Multiplying by the modular inverse of the power at a span's start shifts the span to position 0.
    inverses = powers[len(symbols) - starts] * np.uint64(
        pow(int(powers[-1]), -1, 1 << 64)
    )
    return splitmix64_finalize(
        (prefix_sums[ends] - prefix_sums[starts]) * inverses
        + (ends - starts).astype(np.uint64)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    data, offsets = unpack_binary(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])
