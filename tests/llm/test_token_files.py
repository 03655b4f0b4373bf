"""Test token file byte encoding and verify exact round trips against the tokenizers library."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS
from yieldloom.llm import queries
from yieldloom.llm.byte_bpe import DEFAULT_VOCABULARY, TextEncoder
from yieldloom.llm.byte_codes import decode_numbers, encode_numbers
from yieldloom.llm.token_files import read_token_files, write_token_files
from yieldloom.llm.unigram import tokenizer_file

property_test_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)
FRAGMENTS = [
    *"as' \n\t\x1c\0\u00a0éàß×ж\u0301\u2028漢😀7.",
    "Th",
    "'ll",
    "  ",
    "\r\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder()


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file(DEFAULT_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def read_token_ids(spark, token_dir):
    rows = sorted(
        read_token_files(spark, str(token_dir)).collect(), key=lambda row: row.start
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    return [(row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows]


def test_encodes_control_and_data_bytes_separately():
    control, data = encode_numbers(np.array([0, 255, 256, 65536]))
    assert (control.tolist(), data.tolist()) == ([0b11100100], [255, 0, 1, 0, 0, 1, 0])


@property_test_settings
@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1) | st.integers(0, 300)] * 4)))
def test_number_encoding_round_trips(groups):
    numbers = np.array(groups, np.uint32).ravel()
    assert decode_numbers(*encode_numbers(numbers)).tolist() == numbers.tolist()


@property_test_settings
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    assert encoder(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_word_boundaries_match_reference_for_all_one_and_two_byte_characters(
    encoder, library_ids
):
    texts = [
        "a{0} {0}b{0}, {0}'s{0}7 '{0}\n{0}  {0}".format(chr(code_point))
        for code_point in range(0x800)
    ]
    assert encoder(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_other_tokenizer_types_encode_whole_texts():
    path = tokenizer_file("word_bpe_49k.json")
    texts = ["Some  TEXT, here", ""]
    expected = [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert TextEncoder(path)(pa.array(texts)).to_pylist() == expected


def test_sample_corpus_round_trips(spark, corpus_dir, corpus_texts, library_ids):
    expected, start = [], 0
    for doc_id in sorted(corpus_texts):
        ids = np.array([*library_ids(corpus_texts[doc_id]), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_file_contents(spark, corpus_dir).collect()))
        == expected
    )


def test_files_are_compact_ranked_by_frequency_and_rolled_over(
    spark, make_docs, tmp_path, encoder, library_ids
):
    session = spark.newSession()
    token_dir = tmp_path / "token files"
    ids = (*library_ids(LONG_TEXT), 0)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    write_token_files(
        make_docs([LONG_TEXT] * 8, session),
        str(token_dir),
        encoder,
        file_tokens=len(ids),
    )
    assert read_token_ids(spark, token_dir) == [(doc_id, ids) for doc_id in range(8)]
    output_files = list(token_dir.glob("tokens-*.bin"))
    counts = Counter(ids)
    assert len(output_files) > 2 and sum(
        file.stat().st_size for file in output_files
    ) < 1.3 * 8 * len(ids)
    ids_by_rank = [
        row.token_id
        for row in spark.read.parquet(str(token_dir / "ranks"))
        .orderBy("rank")
        .head(len(counts))
    ]
    assert ids_by_rank == sorted(
        counts, key=lambda token_id: (-counts[token_id], token_id)
    )

    with pytest.raises(FileExistsError):
        write_token_files(make_docs([]), str(token_dir), encoder)
    output_files[0].write_bytes(b"")
    with pytest.raises(PythonException, match="manifest"):
        read_token_ids(spark, token_dir)


def test_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, tmp_path, encoder, library_ids
):
    write_token_files(odd_docs, str(tmp_path / "odd"), encoder)
    actual = read_token_ids(spark, tmp_path / "odd")
    assert Counter(actual) == Counter(
        (doc_id, (*library_ids(text), 0)) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert [doc_id for doc_id, _ in actual] == [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    write_token_files(no_docs, str(tmp_path / "none"), encoder)
    assert read_token_ids(spark, tmp_path / "none") == []
