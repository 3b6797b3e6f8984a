"""Tests that every query with a reference SQL definition returns the same result as that SQL."""

import functools
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from clickledger.catalog import QUERIES
from clickledger.models import sql as models
from clickledger.plans import sql as plans
from clickledger.quality import sql as quality
from clickledger.reports import sql as reports
from clickledger.streaming import sql as streaming
from tests.faults import plans_for_large_tables
from tests.shop import assert_matches_sql, export_lines

DEFINITIONS = {
    name: getattr(module, name.upper())
    for module in (reports, quality, models, plans, streaming)
    for name in QUERIES
    if hasattr(module, name.upper())
}

# Queries that use a different plan for large tables or skewed keys.
SIZE_DEPENDENT = [
    "allocate_ids",
    "attribute_sessions",
    "attribute_stream",
    "attribute_visits",
    "attribution_violations",
    "campaign_incremental_margin",
    "campaign_overlap",
    "campaign_revenue_concentration",
    "conversion_order_gaps",
    "conversion_paths",
    "customer_cohorts",
    "daily_increment",
    "engagement_profile",
    "expected_cvr",
    "fk_orphans",
    "fractional_credit",
    "history_build",
    "idempotent_append",
    "journey_stream",
    "load_row_counts",
    "merge_session_revisions",
    "multi_touch_attribution",
    "order_ingest_stream",
    "order_reconcile",
    "price_orders",
    "session_order_join",
    "warehouse_load",
]

CASES = [
    *[("awkward", name) for name in DEFINITIONS],
    *[("sample", name) for name in DEFINITIONS],
    *[("empty", name) for name in QUERIES],
    *[("as_if_large", name) for name in SIZE_DEPENDENT],
]


def check(spark, name, folder):
    result = QUERIES[name](spark, str(folder))
    if name in DEFINITIONS:
        assert_matches_sql(result, folder, DEFINITIONS[name])
    else:
        assert result.collect() == []


@pytest.fixture(scope="module")
def outcomes(request, spark, shop, awkward):
    """Return a function that runs a dataset's selected cases in parallel (each uses few cores)."""
    headers_only = {"campaigns-1.csv": [], "sessions-1.csv": [], "orders-1.csv": []}
    folder_factories = {
        "awkward": lambda: awkward.root,
        "sample": lambda: request.getfixturevalue("samples") / "sf0.001",
        "empty": lambda: shop(export_lines=export_lines(headers_only)).root,
        "as_if_large": lambda: awkward.root,
    }
    selected_tests = request.session.items
    cases = [
        item.callspec.params
        for item in selected_tests
        if "outcomes" in item.fixturenames
    ]

    @functools.cache
    def run_cases(dataset):
        folder = folder_factories[dataset]()
        query_names = [
            case["name"] for case in reversed(cases) if case["tables"] == dataset
        ]
        plan_context = (
            plans_for_large_tables(spark) if dataset == "as_if_large" else nullcontext()
        )
        with plan_context, ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(check, spark, name, folder) for name in query_names
            }

    return run_cases


@pytest.mark.parametrize("tables, name", CASES)
def test_query_matches_reference_sql(outcomes, tables, name):
    outcomes(tables)[name].result()
