"""Tests for tokenization, sequence planning and packing."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickledger.llm import configurations, queries
from clickledger.llm.packing import assemble_sequences, pack_pieces
from clickledger.llm.tables import read_table
from clickledger.llm.tokens import CachingEncoder, tokenize_and_split
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    collect_sorted_rows,
)


def make_histogram(capacity, counts):
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def assert_gapless(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(tokenizer_path, name):
    rng = random.Random(4)
    path = Path(tokenizer_path).with_name(name)
    fragments = [
        *"  \n\n\t\r'sé1.\0\x1c\x7f\x85\xa0\u2009\u3000日🎈",
        "the",
        "<|endoftext|>",
        "'ll",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    actual = CachingEncoder(path.read_text("utf-8")).encode(pa.array(texts)[1:])
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts[1:], add_special_tokens=False
    )
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_knapsack_finds_highest_value_configuration():
    best_values, first_lengths = configurations.solve_knapsack(
        np.array([0, 0, 0, 4.0, 5.0, 0, 0, 9.5, 0, 0, 0])
    )
    assert best_values.tolist() == [0, 0, 0, 4, 5, 5, 8, 9.5, 10, 12, 13.5]
    assert (first_lengths[10], first_lengths[3], first_lengths[2]) == (7, 3, 0)


def test_plan_is_optimal_where_best_fit_is_not():
    """On these lengths, best-fit decreasing uses 11/9 times the optimal number of sequences."""
    scale = 10**12
    demand = make_histogram(
        100, {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    )
    assert configurations.plan_sequences(demand).total() == 9 * scale


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_demand_exactly(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 60])
    counts = {
        rng.randint(1, capacity): rng.choice([1, 3, 10**9 + 7]) for _ in range(seed)
    }
    planned_counts = Counter()
    for pieces, count in configurations.plan_sequences(
        make_histogram(capacity, counts)
    ).items():
        assert 0 < sum(length * copies for length, copies in pieces) <= capacity
        for length, copies in pieces:
            planned_counts[length] += count * copies
    assert planned_counts == counts


def test_packs_every_token_once_with_near_optimal_sequence_count(
    spark, corpus, tokenizer_path
):
    boundary_docs = [(700, " a" * 2047), (701, " a" * 2048), (702, " a" * 4095)]
    documents = [
        *[(n, generate_text(n, 3 * n)) for n in range(200)],
        *boundary_docs,
        *make_edge_case_documents(),
    ]
    packed_df = queries.packed_pieces(spark, corpus(documents=documents)).cache()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = sorted(range(len(ids), 0, -2048))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(np.array(ids[start:end], "<u4").tobytes())
            expected.append((doc_id, piece, start, end - start, checksum))
    assert collect_sorted_rows(packed_df, 5) == sorted(expected)
    assert (
        assert_gapless(packed_df, 2048) <= sum(row[3] for row in expected) // 2048 + 2
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces = spark.range(600).selectExpr(
        "id as doc_id",
        "0 as piece",
        "if(id < 500, 3, 5) as length",
        "'x' as offset",
        "id as _row",
    )
    packed_df, repacked_df = (
        pack_pieces(df, 20, group_rows=7) for df in (pieces, pieces.repartition(3))
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "_row",
        "sequence_id",
        "offset",
    ]
    assert assert_gapless(packed_df, 20) == 100
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(repacked_df)


def test_raises_on_null_or_oversized_piece_length(spark):
    pieces = spark.range(3).selectExpr(
        "id as doc_id", "0 as piece", "nullif(id * 8, 0) as length"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces, 10)


def test_assembled_sequences_decode_to_original_documents(
    spark, corpus, tokenizer_path
):
    documents = [(n, generate_text(n, n)) for n in range(12)]
    docs_df = read_table(spark, corpus(documents=documents), "documents")
    sequences = assemble_sequences(
        pack_pieces(tokenize_and_split(docs_df, tokenizer_path, 64, 50256), 64)
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    decoded = defaultdict(str)
    for row in sequences.collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        for doc_id, ids in zip(row.doc_ids, pieces):
            decoded[doc_id] += tokenizer.decode(ids.tolist())
    assert decoded == dict(documents)
