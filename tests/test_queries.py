"""Compare each built-in query that has a SQL equivalent with its reference SQL in DuckDB."""

import pytest

from costloom.audit import expected_sql as audit
from costloom.catalog import discover_queries
from costloom.ledger import expected_sql as ledger
from costloom.plans import expected_sql as plans
from costloom.reports import expected_sql as reports
from costloom.sources import expected_sql as sources
from costloom.streaming import expected_sql as streaming
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
EXPECTED = {
    name: getattr(module, name.upper())
    for module in (sources, plans, ledger, reports, audit, streaming)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_sql_on_edge_case_rows(spark, odd_folder, name):
    assert_matches_sql(QUERIES[name](spark, odd_folder), EXPECTED[name], odd_folder)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "name",
    [
        "activity_spend_allocation",
        "amount_outliers",
        "audit_sample",
        "ledger_batch_totals",
        "measure_version_history",
        "reversal_matching",
        "supplier_spend_ranking",
    ],
)
def test_ordered_query_matches_sql_when_groups_span_tasks(spark, sample_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_folder), EXPECTED[name], sample_folder
    )
