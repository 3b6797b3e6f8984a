"""Tests for the Arrow batch helpers shared by the operators."""

import weakref

import numpy as np
import pyarrow as pa
import pytest

from clickledger.llm import buffers


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()], ids=str)
def test_words_in_sliced_batch_respect_row_boundaries_and_hash_by_content(kind):
    prefix = "x" * 80
    texts = pa.array(
        ["skipped", "ab c", "", "ab", f"{prefix}a {prefix}b  {prefix}a", "c"], kind
    )[1:]
    data, offsets = buffers.get_utf8_buffers(texts)
    words = buffers.find_words(data, offsets, buffers.build_byte_classes(b"abcx"))
    hashes = buffers.hash_spans(data, words.starts, words.ends).tolist()
    assert np.diff(words.bounds).tolist() == [2, 0, 1, 3, 1]
    assert [hashes.index(value) for value in hashes] == [0, 1, 0, 3, 4, 3, 1]


def test_slices_cover_every_text_once():
    texts = pa.array(["", "a" * 25, "b", "c" * 9, "", "d"])
    chunks = [texts[row_slice] for row_slice in buffers.iter_slices(texts, 10)]
    assert len(chunks) == 3 and pa.concat_arrays(chunks) == texts


def test_extract_spans_does_not_retain_source_buffer():
    data = np.arange(9, dtype=np.uint8)
    data_ref = weakref.ref(data)
    spans = buffers.extract_spans(data, np.array([1, 2]), np.array([3, 4]))
    del data
    assert spans.to_pylist() == [b"\1\2", b"\2\3"] and data_ref() is None
