"""Tests that every built-in query with reference SQL matches DuckDB's result on the same tables."""

import pytest

from candleworks import settings
from candleworks.plans.catalog import all_queries, get_reference_sql
from tests.support import (
    FORCE_SKEW_HANDLING_CONF,
    assert_same_table,
    run_sql,
    running_together,
)

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if get_reference_sql(query)
]


def selected_queries(request):
    """Return the ``query`` parameter of each selected test that uses the requesting fixture."""
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return [item.callspec.params["query"] for item in test_items]


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    with running_together(spark, selected_queries(request), sample_dir, {}) as results:
        yield results


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    conf = {**FORCE_SKEW_HANDLING_CONF, settings.REPLAY_PARTITION_BYTES.key: 1500}
    with running_together(
        spark, selected_queries(request), awkward_dir, conf
    ) as results:
        yield results


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(sample_results, sample_dir, query):
    assert_same_table(
        sample_results[query].result(), run_sql(get_reference_sql(query), sample_dir)
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_forced_skew_handling(
    awkward_results, awkward_dir, query
):
    expected = run_sql(get_reference_sql(query), awkward_dir)
    assert expected.num_rows > 0
    assert_same_table(awkward_results[query].result(), expected)
