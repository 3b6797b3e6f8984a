"""Detect personal data (PII) by bootstrapping from identifiers with known formats.

Seeds, such as well-formed phone numbers, provide the initial context patterns. Patterns and
identifiers form a bipartite graph in which each side is iteratively scored from the other. A
pattern that mostly matches one kind is trusted. Its other matches, such as numbers in a national
format, are labelled with that kind and support further patterns in the next iteration.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickledger.llm.buffers import iter_slices
from clickledger.llm.identifiers import find_candidates, patterns, find_seeds
from clickledger.llm.joins import broadcast_if_small, salted_left_join
from clickledger.llm.spans import TEXT_KEY, text_hash
from clickledger.llm.tables import select_texts
from clickledger.scratch import stage_as_parquet

# An unlabelled identifier lowers a pattern's confidence, but less than one of a different kind.
UNKNOWN_WEIGHT = 0.25

# Must match the seed of Spark's xxhash64, which hashes caller-supplied examples.
_SEED = 42

_MENTION_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "instance": pa.int64(),
        "patterns": pa.list_(pa.string()),
    }
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text_hash": pa.int64(), "mentions": pa.list_(_MENTION_TYPE)}
)


class Lexicon(NamedTuple):
    """Trusted patterns (pattern, kind, confidence) and new instances (instance, kind, belief)."""

    patterns: DataFrame
    instances: DataFrame


def _extract_mentions(text: str) -> list[tuple]:
    seeds = find_seeds(text)
    return [
        (kind, start, end, _hash_instance(text[start:end]), patterns(text, start, end))
        for kind, start, end in (*seeds, *find_candidates(text, seeds))
    ]


def _hash_instance(value: str) -> int:
    return xxhash.xxh64_intdigest(value.lower().encode(), _SEED) >> 1


def _build_seed_beliefs(instances: DataFrame) -> DataFrame:
    """Deduplicate the labelled ``instances`` (instance, kind) and assign each a belief of 1.0."""
    labelled = instances.dropna().groupBy("instance").agg(F.min("kind").alias("kind"))
    return labelled.withColumn("belief", F.lit(1.0))


def scan_mentions(documents: DataFrame) -> DataFrame:
    """Extract each document's seeds and unlabelled candidates, with their context patterns."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in iter_slices(full_batch["text"])
        ):
            mentions = [_extract_mentions(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                [batch["doc_id"], batch["text_hash"], mentions], _SCAN_SCHEMA
            )

    corpus = select_texts(documents).withColumn("text_hash", text_hash())
    return stage_as_parquet(
        corpus.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA)), "mentions"
    )


def _score_patterns(edges: DataFrame, beliefs: DataFrame) -> DataFrame:
    """Compute the labelled match count and belief-weighted confidence per pattern and kind."""
    labelled_count = F.sum("known").over(Window.partitionBy("pattern"))
    total_weight = (
        labelled_count + UNKNOWN_WEIGHT * (F.col("instances") - labelled_count) + 1
    )
    return (
        edges.join(beliefs, "instance")
        .groupBy("pattern", "instances", "kind")
        .agg(F.sum("belief").alias("support"), F.count("*").alias("known"))
        .withColumn("confidence", F.round(F.col("support") / total_weight, 6))
        .select("pattern", "kind", "known", "confidence")
    )


def _score_instances(edges: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
    """Assign each identifier the kind and confidence of its highest-scoring pattern."""
    best_match = F.max(F.struct(F.col("confidence").alias("belief"), "kind")).alias(
        "best"
    )
    return (
        edges.join(trusted_patterns, "pattern")
        .groupBy("instance")
        .agg(best_match)
        .select("instance", "best.*")
    )


def bootstrap(
    doc_mentions: DataFrame,
    examples: DataFrame | None = None,
    turns: int = 3,
    min_confidence: float = 0.7,
    min_support: int = 5,
) -> Lexicon:
    """Learn patterns and identifiers from the result of ``scan_mentions``.

    A pattern is trusted for a kind if it matches at least ``min_support`` distinct identifiers of
    that kind and their weighted share of its matches is at least ``min_confidence``. Duplicate
    texts add no evidence. ``turns`` limits the number of iterations, and so the hops from a seed;
    higher values increase both recall and semantic drift.

    ``examples`` (value, kind) are additional seeds, such as known customer numbers, and are
    included in the lexicon's instances. Matching is case-insensitive, and examples containing a
    null are ignored. A value listed under several kinds gets the lexicographically smallest one.
    """
    if turns < 1:
        raise ValueError("bootstrapping takes at least one turn")
    mentions = doc_mentions.select(F.inline("mentions"))
    seeds = stage_as_parquet(
        _build_seed_beliefs(mentions.select("instance", "kind")), "seeds"
    )
    user_seeds = seeds.limit(0)
    if examples is not None:
        instance_hash = F.shiftrightunsigned(F.xxhash64(F.lower("value")), 1).alias(
            "instance"
        )
        user_seeds = _build_seed_beliefs(
            examples.where("value is not null").select(instance_hash, "kind")
        )
        user_seeds = stage_as_parquet(
            user_seeds.join(seeds, "instance", "left_anti"), "examples"
        )
        seeds = seeds.unionByName(user_seeds)
    edges = mentions.select("instance", F.explode("patterns").alias("pattern"))
    edges = stage_as_parquet(edges.distinct(), "edges")
    instance_counts = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    edges = salted_left_join(edges, instance_counts, "pattern", spread_by="instance")
    edges = stage_as_parquet(
        edges.where(F.col("instances") >= min_support), "supported-edges"
    )

    beliefs, inferred_count = seeds, 0
    for _ in range(turns):
        is_trusted = (F.col("known") >= min_support) & (
            F.col("confidence") >= min_confidence
        )
        trusted_patterns = stage_as_parquet(
            _score_patterns(edges, beliefs).where(is_trusted).drop("known"), "patterns"
        )
        inferred = _score_instances(
            edges, broadcast_if_small(trusted_patterns, F.octet_length("pattern"))
        )
        inferred = stage_as_parquet(
            inferred.join(seeds, "instance", "left_anti"), "instances"
        )
        previous_count = inferred_count
        inferred_count = inferred.count()
        if inferred_count == previous_count:
            break
        beliefs = seeds.unionByName(inferred)
    return Lexicon(trusted_patterns, inferred.unionByName(user_seeds))


def find_personal_data(
    documents: DataFrame, examples: DataFrame | None = None, **bootstrap_kwargs: float
) -> DataFrame:
    """Find personal data in ``documents`` (doc_id, text), passing other arguments to ``bootstrap``.

    Returns one row per input row: ``doc_id``, ``text_hash`` and ``spans``, as expected by
    ``redact``. Format-based matches come first, sorted by kind and start offset. Every occurrence
    of an example or inferred identifier follows, sorted the same way, with kinds such as
    ``phone_like``. Null and empty texts have no spans, and duplicate rows get identical spans. Long
    texts are scanned in full, in linear time. Extra columns and rows with a null id are ignored.
    Empty input produces empty output.
    """
    doc_mentions = scan_mentions(documents)
    instances = broadcast_if_small(
        bootstrap(doc_mentions, examples, **bootstrap_kwargs).instances
    )
    span = F.struct(F.concat("kind", F.lit("_like")).alias("kind"), "start", "end")
    inferred_spans = (
        doc_mentions.select(*TEXT_KEY, F.inline("mentions"))
        .drop("kind")
        .join(instances, "instance")
        .groupBy(TEXT_KEY)
        .agg(F.sort_array(F.collect_set(span)).alias("discovered"))
    )
    seed_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: mention.dropFields("instance", "patterns"),
    )
    return (
        doc_mentions.select(*TEXT_KEY, seed_spans.alias("spans"))
        .join(inferred_spans, TEXT_KEY, "left")
        .select(
            *TEXT_KEY,
            F.concat("spans", F.coalesce("discovered", F.array())).alias("spans")
        )
    )
