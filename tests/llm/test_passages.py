"""Tests for suffix sorting and repeated passage removal against brute-force references."""

import os
import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm import fragments, queries
from clickledger.llm.external import PriorityQueue
from clickledger.llm.induced_sorting import iter_suffixes_descending
from clickledger.llm.passages import remove_repeated_passages
from clickledger.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    collect_sorted_rows,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abab", b"ccc"]), max_size=40
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    REPETITIVE_CHUNKS,
    st.integers(1, 4),
    st.sampled_from([3, 50]),
    st.sampled_from([256, 1 << 20]),
)
def test_suffix_order_and_lcp_match_naive_sort_in_memory_and_on_disk(
    chunks, repeats, max_lcp, memory_bytes
):
    text = b"".join(chunks) * repeats
    batches = iter_suffixes_descending(
        np.frombuffer(text, np.uint8), max_lcp, memory_bytes
    )
    actual = [pair for batch in batches for pair in zip(*batch)]
    suffixes = sorted((text[start:] for start in range(len(text))), reverse=True)
    assert actual == [
        (
            len(text) - len(suffix),
            min(len(os.path.commonprefix([previous, suffix])), max_lcp),
        )
        for previous, suffix in pairwise([b"", *suffixes])
    ]


def test_priority_queue_returns_all_pairs_in_order_after_spilling():
    keys = np.random.default_rng(5).integers(3000, size=20_000)
    queue, actual = PriorityQueue(memory=2000), []
    for indices in np.split(np.arange(len(keys)), 200):
        queue.push(keys[indices], indices)
    while queue:
        pairs = queue.peek(50)[:300]
        queue.discard(len(pairs))
        actual += pairs.tolist()
    assert [key for key, _ in actual] == sorted(keys)
    assert sorted((value, key) for key, value in actual) == list(enumerate(keys))


def test_suffix_sort_peak_memory_is_below_suffix_array_size():
    text = np.frombuffer(generate_text("text", 100_000).encode(), np.uint8)
    tracemalloc.start()
    count = sum(
        len(positions)
        for positions, _ in iter_suffixes_descending(text, 50, memory=1 << 17)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(text) and peak_bytes < 8 * len(text)


def make_overlapping_documents():
    rng = random.Random(8)
    passage = generate_text("passage", 400)
    excerpts = [
        passage[rng.randrange(1000) :][: rng.randrange(30, 1500)] for _ in range(60)
    ]
    texts = [
        f"{generate_text(n, 9)} {excerpt}{generate_text(-n, 9)}"
        for n, excerpt in enumerate(excerpts)
    ]
    letters = "".join(rng.choices("abcdefgh", k=100))
    texts += [
        letters[:50],
        letters[:50],
        letters[1:50],
        letters[50:75],
        letters[75:],
        letters[25:],
    ]
    texts += [
        generate_text("self") * 3,
        "ab" * 3000,
        "b" + "ab" * 40,
        "x" * 60,
        *[generate_text("copy")] * 30,
    ]
    doc_ids = rng.sample(range(-50, 500), len(texts))
    return list(zip(doc_ids, texts))


def test_repeated_passages_match_brute_force(spark, corpus):
    documents = [
        *make_overlapping_documents(),
        *make_edge_case_documents(),
        (9000, generate_text("passage", 20)),
    ]
    result_df = queries.repeated_passages(spark, corpus(documents=documents))
    assert collect_sorted_rows(result_df) == sorted(
        brute_force.repeated_passages(documents)
    )


def test_repeated_passages_match_brute_force_across_blocks(spark, corpus, monkeypatch):
    monkeypatch.setattr(fragments, "BLOCK_BYTES", 2000)
    documents = make_overlapping_documents()
    result_df = queries.repeated_passages(spark, corpus(documents=documents))
    assert collect_sorted_rows(result_df) == sorted(
        brute_force.repeated_passages(documents)
    )


def test_anchors_are_deduplicated_and_routed_to_min_id_across_blocks(spark):
    blocks = [([1, 1, 2, 2, 3], [7, 7, 9, 7, 9]), ([3, 4], [-5, 8])]
    tables = [
        fragments._distinct_anchors(*np.array(block), n)
        for n, block in enumerate(blocks)
    ]
    anchors_df = spark.createDataFrame(pa.concat_tables(tables))
    assert anchors_df.count() == 5
    assert collect_sorted_rows(fragments._assign_routes(anchors_df, 3)) == [
        (0, 2, 7),
        (0, 3, -5),
        (1, 3, -5),
    ]


@pytest.mark.parametrize(
    "limits", [{"memory_bytes": 4096}, {"route_bytes": 2000}], ids=str
)
def test_spilled_shards_and_oversized_routes_do_not_change_output(
    spark, corpus, limits
):
    documents = make_overlapping_documents()
    documents_df = read_table(spark, corpus(documents=documents), "documents")
    result_df = remove_repeated_passages(documents_df, **limits).selectExpr(
        "doc_id", "sha2(kept, 256)"
    )
    expected = brute_force.repeated_passages(documents)
    assert collect_sorted_rows(result_df) == sorted(
        (row[0], row[-1]) for row in expected
    )
