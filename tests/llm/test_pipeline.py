"""Tests for the pipeline stages and for all queries on empty or null input. The secret is fake."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clickledger.llm import queries
from clickledger.llm.tables import read_table
from clickledger.scratch import stage_as_parquet
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    collect_sorted_rows,
)

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "folder"]
]


def test_each_stage_drops_or_redacts_expected_documents(spark, corpus, tokenizer_path):
    clean = {n: generate_text(n, 300) for n in range(60)}
    low_quality = {
        n: generate_text(n, 300).replace(" ", "### ") for n in range(100, 130)
    }
    duplicates = {200: clean[1], 201: clean[2].replace(" ", "\n")}
    contaminated = {300: f"{generate_text(300, 280)} {generate_text('item', 20)}"}
    with_secret = {400: f"{generate_text(400, 300)} password=not-a-real-one"}
    folder = corpus(
        documents=(
            clean | low_quality | duplicates | contaminated | with_secret
        ).items(),
        labels=[(n, int(n in clean)) for n in clean | low_quality],
        benchmark=[(1, generate_text("item", 20))],
    )
    documents_df = read_table(spark, folder, "documents")
    columns, remaining_ids = documents_df.columns, set(
        clean | low_quality | duplicates | contaminated | with_secret
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped in zip(
        filters, (low_quality, duplicates, contaminated, {}), strict=True
    ):
        documents_df, remaining_ids = stage_as_parquet(
            stage(spark, documents_df, folder), name
        ), remaining_ids - set(dropped)
        assert documents_df.columns == columns
        assert collect_sorted_rows(documents_df, 1) == [
            (n,) for n in sorted(remaining_ids)
        ]

    tokenizer = Tokenizer.from_file(tokenizer_path)
    packed_rows = pack(spark, documents_df, folder).collect()
    decoded = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1])
        for row in packed_rows
    }
    assert decoded == clean | {400: f"{generate_text(400, 300)} [REDACTED]"}


@pytest.mark.usefixtures("tokenizer_path")
def test_pipeline_handles_edge_case_documents(spark, corpus):
    packed_df = corpus_pipeline.run(spark, corpus(documents=make_edge_case_documents()))
    assert {row.doc_id for row in packed_df.collect()} == {9000, 9003, 9004, 9005, 9006}


@pytest.mark.usefixtures("tokenizer_path")
@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "only_nulls"])
def test_all_queries_handle_empty_and_null_only_tables(spark, corpus, rows):
    folder = corpus(
        documents=rows, labels=rows, benchmark=rows, embeddings=rows, pages=rows
    )
    all_queries = [corpus_pipeline.run, *QUERIES]
    with ThreadPoolExecutor(5) as pool:
        counts = list(
            pool.map(lambda query: len(query(spark, folder).collect()), all_queries)
        )
    assert counts == [
        len(rows) * (query != queries.embedding_neighbours) for query in all_queries
    ]
