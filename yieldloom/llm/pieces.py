"""SentencePiece encoding and decoding. Encoding runs unigram Viterbi over a double-array trie, with byte fallback."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.double_array import DoubleArray
from yieldloom.llm.texts import (
    LARGE_SLICE_BYTES,
    MemoizedKernel,
    map_texts,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    iter_slices,
    unpack_binary,
)
from yieldloom.llm.unigram import (
    SPACE_MARKER,
    UnigramModel,
    is_utf8_lead_byte,
    iter_viterbi_edges,
)

# The text SentencePiece outputs when decoding the unknown piece.
UNKNOWN_TEXT = " \u2047 "


def with_pieces(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Tokenize the text, adding ``piece_ids``, ``n_pieces`` and ``round_trip`` (whether decoding restores the text).

    Empty or null text yields no pieces. Out-of-vocabulary characters fall back to byte pieces.
    The round trip fails only if the model's normalizer changes the text, or if the text itself
    contains the space marker, which decodes as a space.
    """
    trie = DoubleArray.of(
        {piece.encode(): piece_id for piece, piece_id in model.pieces.items()}
    )
    encode_segments = MemoizedKernel(
        partial(_encode_segments, model, trie), pa.list_(pa.int32())
    )
    decoder = _Decoder(model)

    def encode(texts: pa.Array) -> pa.Array:
        segments, offsets = model.segments(texts)
        segment_pieces = encode_segments(segments.dictionary).take(segments.indices)
        ids = pa.ListArray.from_arrays(
            segment_pieces.offsets.take(offsets), segment_pieces.values
        )
        matches, start = [], 0
        for chunk in iter_slices(texts):
            matches.append(pc.equal(decoder(ids[start : start + len(chunk)]), chunk))
            start += len(chunk)
        return pa.StructArray.from_arrays(
            [ids, pa.concat_arrays(matches)], ["piece_ids", "round_trip"]
        )

    encoded = map_texts(
        encode,
        "piece_ids array<int>, round_trip boolean",
        slice_bytes=LARGE_SLICE_BYTES,
    )
    ids = encoded["piece_ids"]
    round_trip = encoded["round_trip"]
    return docs.withColumns(
        {
            "piece_ids": ids,
            "n_pieces": F.size(ids).cast("long"),
            "round_trip": round_trip,
        }
    )


def with_decoded_text(
    encoded: DataFrame, model: UnigramModel, output_col: str = "text"
) -> DataFrame:
    """Decode ``piece_ids`` into a text column. A null array decodes to an empty string.

    Space markers become spaces, while the dummy prefix and control pieces are dropped. Null or
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    decoder = _Decoder(model)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decoder(ids)

    return encoded.withColumn(output_col, decode("piece_ids"))


def _encode_segments(
    model: UnigramModel, trie: DoubleArray, segments: pa.Array
) -> pa.Array:
    """Return each segment's best-scoring piece ids. Lattice nodes are byte offsets; segments are NUL-terminated."""
    data, offsets = unpack_binary(segments)
    data = np.insert(data, offsets[1:], 0)
    segment_starts = offsets + np.arange(len(offsets))
    segment_ends = segment_starts[1:] - 1
    is_char_start = is_utf8_lead_byte(data)
    nodes = np.flatnonzero(is_char_start)
    is_char_start[segment_ends] = False
    starts, ends, ids = trie.matches(data, np.flatnonzero(is_char_start))

    next_node = np.zeros(len(data), np.intp)
    next_node[nodes[:-1]] = nodes[1:]
    is_char_start[starts[ends == next_node[starts]]] = False
    unknown_starts = np.flatnonzero(is_char_start)
    starts = np.concatenate([starts, unknown_starts])
    ends = np.concatenate([ends, next_node[unknown_starts]])
    ids = np.concatenate([ids, np.full(len(unknown_starts), model.unknown_id)])

    backpointers = np.full(len(data), -1)
    for edges in iter_viterbi_edges(segment_starts, starts, ends, model.scores[ids]):
        backpointers[ends[edges]] = edges
    on_path = np.zeros(len(data), bool)
    edges = backpointers[segment_ends]
    while len(edges):
        on_path[ends[edges]] = True
        edges = backpointers[starts[edges]]
        edges = edges[edges >= 0]

    path = backpointers[on_path]
    n_pieces = np.where(ids[path] == model.unknown_id, ends[path] - starts[path], 1)
    pieces = np.repeat(ids[path], n_pieces)
    positions = concat_ranges(starts[path], n_pieces)
    pieces = np.where(
        pieces == model.unknown_id, model.byte_ids[data[positions]], pieces
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(positions, segment_starts), pieces.astype(np.int32)
    )


class _Decoder:
    """Decodes lists of piece ids into strings."""

    def __init__(self, model: UnigramModel):
        surfaces = [b""] * len(model.scores)
        for piece, piece_id in model.pieces.items():
            surfaces[piece_id] = piece.replace(SPACE_MARKER, " ").encode()
        for byte, piece_id in enumerate(model.byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[model.unknown_id] = UNKNOWN_TEXT.encode()
        self.surfaces = pa.array(surfaces, pa.binary())
        self.unknown_id = model.unknown_id
        self.has_added_space = np.zeros(len(surfaces), bool)
        if model.processor.normalize("a").startswith(SPACE_MARKER):
            self.has_added_space[
                [
                    i
                    for piece, i in model.pieces.items()
                    if piece.startswith(SPACE_MARKER)
                ]
            ] = True

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, piece_offsets = unpack_binary(self.surfaces.take(ids))
        offsets = piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        has_prefix = np.diff(offsets) > 0
        first_pieces = (
            np.searchsorted(piece_offsets, offsets[:-1][has_prefix], "right") - 1
        )
        has_prefix[has_prefix] = self.has_added_space[ids[first_pieces]]
        texts = pack_binary(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - lengths_to_offsets(has_prefix),
            pa.binary(),
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [re.sub(r"[\udc80-\udcff]", "\ufffd", text) for text in escaped],
                pa.string(),
            )
