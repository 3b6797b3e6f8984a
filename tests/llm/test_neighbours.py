"""Tests for approximate nearest neighbour search, compared with exact brute-force search."""

import math

import numpy as np
import pandas as pd
import pytest

from clickledger.llm import queries
from clickledger.llm.hash_forest import HashForest
from clickledger.llm.neighbours import find_nearest_neighbours
from clickledger.llm.tables import read_table
from tests.llm.corpora import collect_sorted_rows


def compute_recall(neighbours, vectors, query_ids, k):
    """Return mean recall@k, asserting that the reported ranks and distances are correct."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        ranks, ids, scores = zip(*(row[1:] for row in neighbours if row[0] == query_id))
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(distances.argsort(kind="stable")[:k]))
    return hits / k / len(query_ids)


def test_recall_on_sample_embeddings(spark, samples):
    table = pd.read_parquet(samples / "sf0.1/embeddings.parquet").sort_values("vec_id")
    vectors = np.stack(table.embedding).astype(float)
    neighbours = collect_sorted_rows(
        queries.embedding_neighbours(spark, str(samples / "sf0.1"))
    )
    assert compute_recall(neighbours, vectors, range(0, len(vectors), 100), 10) >= 0.9


def test_recall_on_unnormalised_clusters_across_shards_and_blocks(spark, corpus):
    rng = np.random.default_rng(3)
    centres = 50 + rng.normal(size=(30, 12)) * rng.uniform(1, 20, (30, 1))
    vectors = (centres.repeat(40, axis=0) + rng.normal(size=(1200, 12))).astype(
        np.float32
    )
    embeddings_df = read_table(
        spark, corpus(embeddings=enumerate(vectors.tolist())), "embeddings"
    )
    query_df = embeddings_df.where("vec_id % 20 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    neighbours = collect_sorted_rows(
        find_nearest_neighbours(
            embeddings_df, query_df, k=5, trees=16, task_values=1500
        )
    )
    assert (
        compute_recall(neighbours, vectors.astype(float), range(0, 1200, 20), 5) >= 0.9
    )


def test_small_radius_stops_search_before_visiting_distant_vectors():
    vectors = np.random.default_rng(4).normal(size=(3000, 32))
    forest = HashForest(vectors, trees=16)
    indices, _ = forest.search(
        vectors[7], forest.strings(vectors[7:8])[0], 3000, 0.5, recall=0.95
    )
    assert indices[0] == 7 and len(indices) < 30


def test_breaks_ties_by_smallest_id_and_excludes_invalid_vectors(spark, corpus):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]]
    rows = [
        *[(n, [1.0, 2.0]) for n in range(95, 140)],
        *[
            (n, vector)
            for start in (1, 200)
            for n, vector in zip(range(start, 900, 100), invalid)
        ],
        *[(1000, [0.0, 0.0, 1.0]), (1001, [3.0, 4.0, 1.0])] * 2,
    ]
    neighbours = collect_sorted_rows(
        queries.embedding_neighbours(spark, corpus(embeddings=rows))
    )
    ranked_ties = enumerate([*range(95, 100), *range(101, 106)], 1)
    assert neighbours == [
        *[(100, rank, n, 0.0) for rank, n in ranked_ties],
        (1000, 1, 1001, 5.0),
    ]
