"""Tests for the quality model, evaluated on held-out labels. Low-quality texts are synthetic."""

import zlib

import numpy as np
import pandas as pd
import pytest

from clickledger.llm import queries
from clickledger.llm.network import fit_network, fit_temperature
from clickledger.llm.random_indexing import fit_word_vectors
from clickledger.llm.tables import read_table, select_texts
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    collect_sorted_rows,
)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(1500, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    network = fit_network(features[:1000], labels[:1000], hidden_units=16)
    assert (
        np.mean((network.probabilities(features[1000:]) > 0.5) == labels[1000:]) > 0.95
    )


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


@pytest.mark.parametrize("labels, share", [([], 0.5), ([1, 1], 0.75), ([0, 0, 0], 0.2)])
def test_network_predicts_smoothed_prior_when_a_class_is_missing(labels, share):
    network = fit_network(np.ones((len(labels), 3)), np.array(labels), hidden_units=4)
    assert network.probabilities(np.eye(3)) == pytest.approx([share] * 3)


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(
    spark, corpus
):
    rows = enumerate(["the cat sat", "the dog sat", "alone", "", "a bird flew"])
    documents_df = select_texts(read_table(spark, corpus(documents=rows), "documents"))
    vectors, repartitioned_vectors = (
        fit_word_vectors(df, 4096, 16)
        for df in (documents_df, documents_df.repartition(3))
    )
    nonzero_vectors = vectors[vectors.any(axis=1)]
    assert (len(nonzero_vectors), len(np.unique(nonzero_vectors, axis=0))) == (7, 6)
    assert np.array_equal(vectors, repartitioned_vectors)


def test_held_out_predictions_have_high_recall_and_low_brier_score(spark, samples):
    scores = queries.quality_scores(spark, str(samples / "sf0.01")).toPandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(samples / "sf0.01/labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02


def test_scores_cover_edge_cases_and_are_independent_of_held_out_labels(spark, corpus):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    synthetic_docs = [
        (n, generate_text(n) if n % 2 else generate_text(n).replace(" ", "!!! "))
        for n in range(120)
    ]
    labels = [*[(n, n % 2) for n in range(120)], (1, 1), (9000, None), (404, 1)]
    flipped_labels = [
        (n, int(not label) if is_held_out(n) else label) for n, label in labels
    ]
    documents = synthetic_docs + make_edge_case_documents()
    actual, actual_flipped = (
        collect_sorted_rows(
            queries.quality_scores(
                spark, corpus(documents=documents, labels=label_rows)
            )
        )
        for label_rows in (labels, flipped_labels)
    )
    assert actual == actual_flipped
    assert [row[:2] for row in actual] == [(n, is_held_out(n)) for n, _ in documents]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in actual
    )
    assert [row[3] for row in actual[:120]] == [n % 2 for n in range(120)]
