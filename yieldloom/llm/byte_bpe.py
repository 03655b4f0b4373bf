"""Text encoding with ``tokenizers``. Each distinct word is encoded only once where that gives identical token IDs."""

import json
import string
from itertools import accumulate, chain, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from yieldloom.llm.texts import (
    MemoizedKernel,
    lengths_to_offsets,
    iter_slices,
    split_segments,
    unpack_binary,
)
from yieldloom.llm.unigram import tokenizer_file

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Latin, Greek and Cyrillic letters of one or two UTF-8 bytes. The byte-level pre-tokenizer treats a sequence
# of them, with an optional leading space, as one word.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_IS_TWO_BYTE_LETTER = np.zeros(1 << 16, bool)
_IS_TWO_BYTE_LETTER[
    [int.from_bytes(letter.encode()) for letter in _LETTERS if not letter.isascii()]
] = True

# Regardless of context, the byte-level pre-tokenizer always splits between a letter and a non-letter ASCII
# character, and between a visible ASCII character and whitespace.
_ASCII_LETTERS = list(string.ascii_letters.encode())
_IS_SPLIT_POINT = np.zeros((256, 256), bool)
_IS_SPLIT_POINT[
    np.ix_(_ASCII_LETTERS, [byte for byte in range(128) if byte not in _ASCII_LETTERS])
] = True
_IS_SPLIT_POINT[
    np.ix_(range(ord("!"), ord("~") + 1), list(string.whitespace.encode()))
] = True

# Byte-level alphabet: visible bytes map to their Latin-1 character, all others to code points from 256 up.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and not chr(byte).isspace() for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


class TextEncoder:
    """Batch encoder that produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str | None = None):
        self.tokenizer = Tokenizer.from_file(path or tokenizer_file(DEFAULT_VOCABULARY))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self.id_type = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        self._id_bytes = np.zeros(self.n_ids, np.int64)
        self._id_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = _is_plain_byte_level(json.loads(self.tokenizer.to_str()))
        self._lists = pa.list_(pa.from_numpy_dtype(self.id_type))
        self._word_ids = MemoizedKernel(self._encode_words, self._lists)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token IDs. Texts containing an added token are encoded whole to avoid splitting it."""
        needs_fallback = np.full(len(texts), not self._by_word)
        for token in self._added:
            needs_fallback |= np.asarray(pc.match_substring(texts, token))
        if not needs_fallback.any():
            return self._encode_by_word(texts)
        chunks = [self._encode_by_word(texts.filter(~needs_fallback))]
        chunks += map(self._encode_whole, iter_slices(texts.filter(needs_fallback)))
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(needs_fallback, kind="stable"))
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, self._lists)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = split_segments(texts, _IS_SPLIT_POINT, _with_ascii_endings)
        ids_per_word = self._word_ids(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(offsets), ids_per_word.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each segment's token IDs. The pre-tokenizer is slow, so it only runs on those that may split."""
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self.tokenizer.model.tokenize
        data, offsets = unpack_binary(words)
        # Each byte maps to one character, so byte offsets also apply to the mapped text and its tokens.
        mapped_text, boundaries = (
            _BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le"),
            offsets.tolist(),
        )
        may_split = ~np.asarray(
            pc.match_substring_regex(words, rf"\A ?[{_LETTERS}]+\z")
        )
        for start, word in zip(
            offsets[:-1][may_split].tolist(), words.filter(may_split).to_pylist()
        ):
            boundaries += (
                start + end
                for end in accumulate(len(part) for part, _ in pre_tokenize(word)[:-1])
            )
        tokens = chain.from_iterable(
            tokenize(mapped_text[start:end])
            for start, end in pairwise(sorted(boundaries))
        )
        ids = np.fromiter(map(attrgetter("id"), tokens), self.id_type)
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._id_bytes[ids]), offsets), ids
        )


def _with_ascii_endings(data: np.ndarray) -> np.ndarray:
    """Return a copy with each two-byte letter's last byte set to an ASCII letter, so a split can follow it too."""
    lead_positions = np.flatnonzero(data[:-1] >= 0xC0)
    masked = data.copy()
    byte_pairs = data[lead_positions].astype(np.uint16) << 8 | data[lead_positions + 1]
    masked[lead_positions[_IS_TWO_BYTE_LETTER.take(byte_pairs)] + 1] = ord("a")
    return masked


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether the tokenizer applies only byte-level pre-tokenization and BPE merges."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and config["normalizer"] is None
    )
