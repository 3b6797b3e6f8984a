"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input columns.
Rows with a null ``doc_id`` are dropped, null text is treated as empty, and empty input produces
empty output. Text is never truncated, and extra columns pass through regardless of their names.
Duplicate rows are treated identically, except in the deduplication stage, which keeps only one.

    spark-submit corpus_pipeline.py <folder of documents, labels and benchmark> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.credentials import find_secrets
from clickledger.llm.decontamination import drop_contaminated
from clickledger.llm.packing import assemble_sequences, pack_pieces
from clickledger.llm.quality import drop_low_quality, fit_quality_model
from clickledger.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    TOKENIZER,
    is_held_out,
)
from clickledger.llm.simhash import drop_near_duplicates
from clickledger.llm.spans import redact
from clickledger.llm.tables import read_table
from clickledger.llm.tokens import tokenize_and_split, get_tokenizer_path
from clickledger.scratch import stage_as_parquet
from clickledger.session import build_session


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model. If there are no labels, keep all documents."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_low_quality(docs, fit_quality_model(docs, train_labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return redact(docs, find_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum and packed position."""
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = stage_as_parquet(transform(spark, docs, sf_dir), stage_name)
    return docs


def main() -> None:
    """Write the training sequences of a corpus as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
