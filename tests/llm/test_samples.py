"""Compare queries that have exact results with reference implementations on the sample tables."""

import duckdb
import pytest

from clickledger.llm import queries, sql
from tests.llm import brute_force
from tests.llm.corpora import SCHEMAS, collect_sorted_rows


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.001")


def run_sql(folder, statement):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"create view {name} as from '{folder}/{name}.parquet'")
        result = conn.execute(statement)
        return [column[0] for column in result.description], sorted(result.fetchall())


@pytest.mark.parametrize("name", ["benchmark_overlap", "url_verdicts"])
def test_query_matches_reference_sql(spark, folder, name):
    result_df = getattr(queries, name)(spark, folder)
    assert (result_df.columns, collect_sorted_rows(result_df)) == run_sql(
        folder, getattr(sql, name.upper())
    )


@pytest.mark.parametrize("name", ["simhash_groups", "repeated_passages"])
def test_query_matches_brute_force(spark, folder, name):
    _, documents = run_sql(folder, "select doc_id, text from documents")
    assert collect_sorted_rows(getattr(queries, name)(spark, folder)) == getattr(
        brute_force, name
    )(documents)
