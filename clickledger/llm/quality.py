"""Classify document quality with a small neural network over pooled random-indexing vectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.buffers import to_list_array
from clickledger.llm.network import Network, fit_network
from clickledger.llm.random_indexing import (
    fit_word_vectors,
    pool_word_vectors,
    pooled_size,
)
from clickledger.llm.tables import identified, select_texts
from clickledger.scratch import stage_as_parquet


@dataclass(frozen=True)
class QualityModel:
    """A classifier and its broadcast word vectors, whose size is independent of the corpus."""

    word_vectors: Broadcast
    network: Network

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality, based on all of its words.

        Null, empty and blank texts are scored as an all-zero feature vector.
        """
        vectors, network = self.word_vectors, self.network

        @F.arrow_udf("double")
        def quality_score(batch: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(pool_word_vectors(batch, vectors.value))
            )

        return quality_score(F.coalesce(text, F.lit("")))


def _sample_training_rows(
    corpus: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct labelled documents deterministically by id hash."""
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(corpus.select("doc_id"), "doc_id", "left_semi")
    )
    sample = stage_as_parquet(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit),
        "quality-sample",
    )
    return corpus.join(F.broadcast(sample), "doc_id")


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    vocabulary_size: int = 1 << 15,
    dimensions: int = 64,
    hidden_units: int = 32,
) -> QualityModel:
    """Train a model on ``documents`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Word vectors are fitted on all documents, and the network on a deterministic sample of at most
    ``max_training_rows`` labelled ones. Null labels and labels with no matching document are
    ignored, conflicting labels resolve to low quality, and training examples are deduplicated.
    With no labels, or only one class, all texts get the same score.
    """
    corpus = select_texts(documents)
    matrix = fit_word_vectors(corpus, vocabulary_size, dimensions)
    vectors = corpus.sparkSession.sparkContext.broadcast(matrix)
    num_features = pooled_size(matrix)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = pool_word_vectors(batch["text"], vectors.value).reshape(-1)
            features = to_list_array(np.arange(len(batch) + 1) * num_features, pooled)
            yield batch.select(["doc_id", "quality"]).append_column(
                "features", features
            )

    examples = (
        _sample_training_rows(corpus, labels, max_training_rows)
        .mapInArrow(extract_features, "doc_id long, quality int, features array<float>")
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    network = fit_network(features, examples["quality"].to_numpy(), hidden_units)
    return QualityModel(vectors, network)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row, including duplicates.

    Identical texts get the same score, long texts are not truncated, and null text is treated as
    empty. Extra columns and rows with a null id are ignored. Empty input produces empty output.
    """
    return select_texts(documents).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents that score at least ``min_score``, preserving all columns."""
    return identified(documents).filter(model.score(F.col("text")) >= min_score)
