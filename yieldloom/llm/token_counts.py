"""Count the unigram tokens in each text without materializing the token sequence.

An Aho-Corasick automaton finds all matching pieces in one scan. The Viterbi recursion then tracks a token count
alongside each node's best score, so it needs no backpointers or second pass.
"""

from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from yieldloom.llm.texts import (
    LARGE_SLICE_BYTES,
    MemoizedKernel,
    map_texts,
    lengths_to_offsets,
)
from yieldloom.llm.unigram import UnigramModel, iter_viterbi_edges

# Delimits the segments within a scan. SentencePiece does not allow this character in any piece.
_SEPARATOR = "\0"

# The smallest code points that require two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def with_token_count(
    docs: DataFrame, model: UnigramModel, output_col: str = "n_tokens"
) -> DataFrame:
    """Add a column with the token count of the text's best segmentation, or 0 for an empty or null text.

    Out-of-vocabulary characters count as one token per byte. BOS and EOS tokens are not counted.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    piece_lengths = np.zeros(len(model.scores), np.int64)
    for piece, piece_id in model.pieces.items():
        automaton.add_word(piece, piece_id)
        piece_lengths[piece_id] = len(piece)
    automaton.make_automaton()
    count_per_segment = MemoizedKernel(
        partial(_count_segment_tokens, model, automaton, piece_lengths), pa.int64()
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        segments, offsets = model.segments(texts)
        counts = count_per_segment(segments.dictionary).take(segments.indices)
        return pa.array(np.diff(lengths_to_offsets(counts.to_numpy())[offsets]))

    return docs.withColumn(
        output_col, map_texts(count_tokens, "long", slice_bytes=LARGE_SLICE_BYTES)
    )


def _count_segment_tokens(
    model: UnigramModel,
    automaton: ahocorasick.Automaton,
    piece_lengths: np.ndarray,
    segments: pa.Array,
) -> pa.Array:
    text = _SEPARATOR.join(segments.to_pylist()) + _SEPARATOR
    lattice_offsets = lengths_to_offsets(pc.utf8_length(segments).to_numpy() + 1)
    last_char_positions, piece_ids = (
        np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64)
        .reshape(-1, 2)
        .T
    )

    is_unknown = np.ones(len(text), bool)
    is_unknown[last_char_positions[piece_lengths[piece_ids] == 1]] = is_unknown[
        lattice_offsets[1:] - 1
    ] = False
    unknown_positions = np.flatnonzero(is_unknown)
    n_bytes = 1 + np.searchsorted(
        _UTF8_WIDTH_THRESHOLDS,
        np.frombuffer(text.encode("utf-32-le"), "<u4")[unknown_positions],
        "right",
    )

    starts = np.concatenate(
        [last_char_positions + 1 - piece_lengths[piece_ids], unknown_positions]
    )
    ends = np.concatenate([last_char_positions, unknown_positions]) + 1
    scores = model.scores[
        np.concatenate([piece_ids, np.full(len(unknown_positions), model.unknown_id)])
    ]
    n_pieces = np.concatenate([np.ones(len(piece_ids), np.int64), n_bytes])
    counts = np.zeros(len(text), np.int64)
    for edges in iter_viterbi_edges(lattice_offsets, starts, ends, scores):
        counts[ends[edges]] = counts[starts[edges]] + n_pieces[edges]
    return pa.array(counts[lattice_offsets[1:] - 1])
