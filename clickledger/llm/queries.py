"""Queries that run each corpus operator with production settings on the tables in a folder.

Large outputs such as texts, spans and token ids are reported as counts and digests, so that two
runs can be compared cheaply.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.credentials import STRONG_PATTERNS, find_secrets
from clickledger.llm.decontamination import find_contamination
from clickledger.llm.identifiers import SEED_KINDS
from clickledger.llm.neighbours import find_nearest_neighbours
from clickledger.llm.packing import pack_pieces
from clickledger.llm.passages import remove_repeated_passages
from clickledger.llm.personal_data import find_personal_data
from clickledger.llm.quality import fit_quality_model, score_quality
from clickledger.llm.simhash import group_near_duplicates
from clickledger.llm.tables import read_table
from clickledger.llm.tokens import tokenize_and_split, get_tokenizer_path
from clickledger.llm.urls import ALLOW, BLOCK, classify_urls

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER = "byte_bpe_50k.json"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def is_held_out() -> Column:
    """Return a predicate for the one third of ids held out to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report counts and a digest of fixed-pattern matches, plus all spans serialised as text."""

    def serialise_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialise_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize documents and assign each piece a position in a 2,048-token training sequence."""
    documents = read_table(spark, folder, "documents")
    pieces = tokenize_and_split(
        documents, get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = read_table(spark, folder, "documents")
    groups = group_near_duplicates(documents, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(documents, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality model trained without the held-out labels."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(documents, labels.filter(~is_held_out()))
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document, with their associated logins and endpoints."""
    findings = find_secrets(read_table(spark, folder, "documents"))
    return _build_span_report(findings, [pattern.name for pattern in STRONG_PATTERNS])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the personal data in each document, matched by format or inferred from context."""
    return _build_span_report(
        find_personal_data(read_table(spark, folder, "documents")), SEED_KINDS
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter("vec_id % 100 = 0").selectExpr(
        "vec_id as query_id", "embedding"
    )
    return find_nearest_neighbours(vectors, queries, k=10).withColumnRenamed(
        "distance", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in an earlier document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=50
    )
    removed_bytes = F.expr(
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start)"
    )
    return deduplicated.select(
        "doc_id",
        (F.length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    rules = pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    return classify_urls(
        read_table(spark, folder, "pages"), spark.createDataFrame(rules)
    )
