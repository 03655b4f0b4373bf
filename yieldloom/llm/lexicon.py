"""A lexicon of abusive words and word stems, learned from labelled texts in any language."""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.labels import FOLDS
from yieldloom.llm.shingles import hash_shingles
from yieldloom.llm.texts import (
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    iter_slices,
    split_words,
    hash_strings,
    unpack_binary,
)

WORD_SLICE_BYTES = 1 << 22
DEDUP_SHINGLE_WORDS = 5

# A word's terms are the word itself and its prefixes of these lengths, which act as stems to match inflected forms.
STEM_LETTERS = (4, 5, 7)

# Evidence is the log-likelihood ratio that a term is abusive, assuming this fraction of an abusive term's occurrences
# is in toxic texts. Within a text, a stem is counted once per distinct word with that stem.
TOXIC_SHARE_OF_ABUSIVE = 0.95
WEAK, FAIR, STRONG, CERTAIN = EVIDENCE_LEVELS = (5.0, 10.0, 20.0, 80.0)

# Leetspeak characters, the letters they replace, and separators inserted between letters to obfuscate a word.
DISGUISES = b"013457@$!"
DISGUISED = b"oieastasi"
FILLERS = b".*-_"


@dataclass(frozen=True)
class Lexicon:
    """Term hashes sorted in ascending order, with the evidence that each term is abusive."""

    terms: np.ndarray
    evidence: np.ndarray

    def look_up(self, terms: np.ndarray) -> np.ndarray:
        """Return the evidence score for each term, or 0 for terms not in the lexicon."""
        if len(self.terms) == 0:
            return np.zeros(terms.shape)
        indices = np.searchsorted(self.terms, terms) % len(self.terms)
        return np.where(self.terms[indices] == terms, self.evidence[indices], 0.0)

    def with_words(self, words: Sequence[str]) -> "Lexicon":
        """Return a copy of this lexicon with the given words upserted at the ``CERTAIN`` evidence level."""
        new_terms = hash_word_terms(deobfuscate_words(pa.array(words, pa.string())))[0]
        terms, first_indices = np.unique(
            np.concatenate([new_terms, self.terms]), return_index=True
        )
        return Lexicon(
            terms,
            np.concatenate([np.full(len(new_terms), CERTAIN), self.evidence])[
                first_indices
            ],
        )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words), string.punctuation + "¡¿«»‘’“”…")


def deobfuscate_words(words: pa.Array) -> pa.Array:
    """Normalize and deobfuscate words: ``1d10t``, ``i.d.i.o.t`` and ``idioooot`` all become ``idiot``."""
    data, offsets = unpack_binary(normalize_words(words))
    letters = np.frombuffer(
        data.tobytes().translate(bytes.maketrans(DISGUISES, DISGUISED)), np.uint8
    )
    is_repeat = np.zeros(len(letters) + 1, bool)
    is_repeat[1:-1] = letters[1:] == letters[:-1]
    is_repeat[offsets] = False
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    keep_mask = ~(is_elongated[:-1] | np.isin(letters, list(FILLERS), kind="sort"))
    return pack_binary(
        letters[keep_mask], lengths_to_offsets(keep_mask)[offsets], pa.string()
    )


def hash_word_terms(words: pa.Array) -> np.ndarray:
    """Return a matrix of term hashes with one column per word: the full word in row 0, its stems in the other rows."""
    terms = [
        words,
        *(pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LETTERS),
    ]
    return np.stack(
        [hash_strings(strings) + np.uint64(kind) for kind, strings in enumerate(terms)]
    ).view(np.int64)


def learn_lexicons(
    examples: DataFrame, toxic_fraction: float, max_terms: int
) -> tuple[Lexicon, list[Lexicon]]:
    """Learn one lexicon from all examples and an out-of-fold lexicon for each fold.

    ``toxic_fraction`` is the fraction of all text in toxic examples, which is the base rate for a harmless term.
    Only the top ``max_terms`` terms by evidence are kept, which bounds the model size.
    """
    base_rate = min(max(toxic_fraction, 0.001), 0.5)
    toxic_weight = math.log(TOXIC_SHARE_OF_ABUSIVE / base_rate)
    clean_weight = math.log((1 - TOXIC_SHARE_OF_ABUSIVE) / (1 - base_rate))

    def sum_evidence(mask: Column) -> Column:
        return (
            F.sum(F.col("toxic") * mask) * toxic_weight
            + F.sum(F.col("clean") * mask) * clean_weight
        )

    fold_cols = [f"without_{fold}" for fold in range(FOLDS)]
    top_terms = (
        _deduplicate_examples(examples)
        .mapInArrow(_count_terms, "term long, fold int, toxic long, clean long")
        .groupBy("term")
        .agg(
            sum_evidence(F.lit(1)).alias("overall"),
            *(
                sum_evidence((F.col("fold") != fold).cast("int")).alias(c)
                for fold, c in enumerate(fold_cols)
            ),
        )
        .filter(F.greatest("overall", *fold_cols) >= WEAK)
        .orderBy(F.desc("overall"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    overall, *by_fold = (
        Lexicon(top_terms["term"].to_numpy(), top_terms[c].to_numpy())
        for c in ["overall", *fold_cols]
    )
    return overall, by_fold


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash, so duplicates of a toxic text don't mark all its words as abusive."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        shingles, offsets = hash_shingles(DEDUP_SHINGLE_WORDS, texts)
        return pa.array(shingles[offsets[:-1]].view(np.int64))

    grouped = examples.withColumn(
        "shingle", map_texts(compute_minhash, "long")
    ).groupBy("shingle", "label")
    deduplicated = grouped.agg(F.min(F.struct("doc_id", "text", "fold")).alias("first"))
    return deduplicated.select("first.text", "label", "first.fold")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count term occurrences in the toxic and clean texts of each fold, pre-aggregated per slice."""
    for batch in batches:
        for fold in range(FOLDS):
            rows = batch.filter(pc.equal(batch["fold"], fold))
            labels = rows["label"].to_numpy()
            for texts in iter_slices(rows["text"], WORD_SLICE_BYTES):
                words, offsets = split_words(texts)
                encoded = words.dictionary_encode()
                normalized = deobfuscate_words(encoded.dictionary).dictionary_encode()
                pair_keys = np.sort(
                    normalized.indices.take(encoded.indices).to_numpy()
                    * np.int64(len(texts))
                    + offsets_to_parent_indices(offsets)
                )
                word_ids, text_ids = np.divmod(
                    pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts)
                )
                for hashes in hash_word_terms(normalized.dictionary):
                    terms, term_ids = np.unique(hashes, return_inverse=True)
                    counts = np.bincount(
                        2 * term_ids[word_ids] + labels[text_ids],
                        minlength=2 * len(terms),
                    )
                    folds = np.full(len(terms), fold, np.int32)
                    yield pa.record_batch(
                        {
                            "term": terms,
                            "fold": folds,
                            "toxic": counts[1::2],
                            "clean": counts[::2],
                        }
                    )
                labels = labels[len(texts) :]
