"""Test the array utilities shared by the text operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from yieldloom.llm import texts

property_test_settings = settings(deadline=None, database=None, derandomize=True)


@property_test_settings
@given(st.lists(st.text(max_size=40), max_size=30), st.integers(1, 400))
def test_slices_contain_each_value_exactly_once(values, slice_bytes):
    chunks = list(texts.iter_slices(pa.array(values, pa.string()), slice_bytes))
    assert [value for chunk in chunks for value in chunk.to_pylist()] == values
    assert all(
        len(texts.unpack_binary(chunk[:-1])[0]) <= slice_bytes for chunk in chunks
    )


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_sliced_array_round_trips_through_unpack_and_pack(kind):
    values = pa.array(["skipped", "é", "", "last"], kind)[1:]
    assert texts.pack_binary(*texts.unpack_binary(values), pa.string()).to_pylist() == [
        "é",
        "",
        "last",
    ]


@property_test_settings
@given(st.lists(st.text("ab\0", max_size=4), max_size=30))
def test_hash_depends_only_on_string_value(values):
    hashes = texts.hash_strings(pa.array(values, pa.string())).tolist()
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@property_test_settings
@given(st.lists(st.text("ab \n\t ", max_size=12), min_size=1, max_size=8))
def test_splits_words_on_any_whitespace(values):
    words, offsets = texts.split_words(pa.array(values))
    assert [part.tolist() for part in np.split(np.asarray(words), offsets[1:-1])] == [
        v.split() or [""] for v in values
    ]


def test_memoized_kernel_computes_each_string_once_until_cache_is_full(monkeypatch):
    cache_misses = []

    def record_and_uppercase(strings):
        cache_misses.extend(strings.to_pylist())
        return pc.utf8_upper(strings)

    monkeypatch.setattr(texts, "LARGE_SLICE_BYTES", 8)
    kernel = texts.MemoizedKernel(record_and_uppercase, pa.string())
    for strings in (["a", "b"], ["c", "a"], [], ["b", "c"]):
        assert kernel(pa.array(strings, pa.string())).to_pylist() == [
            value.upper() for value in strings
        ]
    assert cache_misses == ["a", "b", "c", "c"]


def test_replaces_invalid_utf8(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert (
        invalid_df.select(texts.map_texts(lambda values: values, "string")).first()[0]
        == "a�b"
    )
