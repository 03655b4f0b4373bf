"""Unigram model built from a SentencePiece vocabulary, with Viterbi decoding over the pieces that match a text."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from yieldloom.llm.texts import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_segments,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "\u2581"

# SentencePiece scores an out-of-vocabulary character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10

# Rank-derived scores are quantized to this step so that sums are exact and rounding errors cannot affect ties.
SCORE_STEP = 1 / 64


def tokenizer_file(file_name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


@dataclass(frozen=True)
class UnigramModel:
    """A unigram vocabulary: matchable ``pieces`` and their ids, a log score per id, and the byte fallback ids."""

    processor: SentencePieceProcessor
    pieces: dict[str, int]
    scores: np.ndarray
    byte_ids: np.ndarray
    may_cut: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "UnigramModel":
        """Load a model file with byte fallback. SentencePiece is used only to parse the file and normalize text.

        BPE files store merge ranks instead of log scores. Their pieces are assigned Zipf log probabilities
        by rank, so texts are segmented with the unigram algorithm rather than with BPE merges.
        """
        processor = SentencePieceProcessor(
            model_file=path or tokenizer_file(DEFAULT_MODEL)
        )
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError("The model has no byte fallback")
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        matchable_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        ]
        pieces = dict(zip(processor.id_to_piece(matchable_ids), matchable_ids))

        scores = np.array(
            [processor.get_score(piece_id) for piece_id in piece_ids], np.float32
        )
        if (scores == scores.round()).all():
            weights = 1 / np.arange(1, len(matchable_ids) + 1)
            scores[matchable_ids] = (
                np.log(weights / weights.sum()) / SCORE_STEP
            ).round() * SCORE_STEP
        scores[processor.unk_id()] = scores[matchable_ids].min() - UNKNOWN_PENALTY

        can_split = np.tile(is_utf8_lead_byte(np.arange(256)), (256, 1))
        for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
            can_split[pair] = False
        return cls(processor, pieces, scores, np.array(byte_ids, np.int32), can_split)

    @property
    def unknown_id(self) -> int:
        """The unknown token id, used for lattice edges over out-of-vocabulary characters."""
        return self.processor.unk_id()

    def segments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalize texts, split them at character boundaries no piece spans, and return segments and per-text offsets.

        Every lattice path passes through these boundaries, so each distinct segment is tokenized only once.
        """
        normalized = pa.array(
            [self.processor.normalize(text.as_py()).encode() for text in texts],
            pa.binary(),
        )
        return split_segments(normalized, self.may_cut)


def is_utf8_lead_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def iter_viterbi_edges(
    lattice_offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    scores: np.ndarray,
) -> Iterator[np.ndarray]:
    """Run the Viterbi recursion on a batch of lattices, yielding the nodes' best incoming edges from left to right.

    Lattice ``i`` contains the nodes in ``[lattice_offsets[i], lattice_offsets[i + 1])``. As in SentencePiece,
    scores are accumulated in single precision and ties are broken in favor of the edge that starts first.
    """
    best_scores = np.full(lattice_offsets[-1], -np.inf, np.float32)
    best_scores[lattice_offsets[:-1]] = 0
    earliest_starts = np.full(lattice_offsets[-1], lattice_offsets[-1])
    depths = (
        np.arange(lattice_offsets[-1])
        - lattice_offsets[offsets_to_parent_indices(lattice_offsets)]
    )
    depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))[ends]
    order = np.argsort(depths, kind="stable")
    for level_start, level_stop in pairwise(
        lengths_to_offsets(np.bincount(depths)).tolist()
    ):
        edges = order[level_start:level_stop]
        sources, targets = starts[edges], ends[edges]
        path_scores = best_scores[sources] + scores[edges]
        np.maximum.at(best_scores, targets, path_scores)
        best_indices = np.flatnonzero(path_scores == best_scores[targets])
        sources = sources[best_indices]
        targets = targets[best_indices]
        np.minimum.at(earliest_starts, targets, sources)
        yield edges[best_indices[sources == earliest_starts[targets]]]
