"""Tests that each plan with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from billweave.plans.catalog import all_plans, sql_statement
from tests.comparison import assert_matches_sql

PLANS_WITH_SQL = {
    name: plan for name, plan in all_plans().items() if sql_statement(plan)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, table_folders):
    """Run the selected comparisons concurrently, since plans on small tables are latency-bound."""

    def compare(name: str, tables: str) -> int:
        plan = PLANS_WITH_SQL[name]
        data_dir = table_folders[tables]
        return assert_matches_sql(
            plan(spark.newSession(), data_dir), sql_statement(plan), data_dir
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_plan_matches_reference_sql(request, comparisons, name, tables):
    row_count = comparisons[request.node.name].result()
    assert row_count > 0, f"{name} has nothing to compare on the {tables} tables"
