"""Compare each plan that has an exact result with its independent SQL reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from pricecast.plans import get_all_plans
from tests.support import assert_matches_sql

PLANS = get_all_plans()
SQL_STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (
        statement := getattr(
            import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}
# Plans that check their input size and switch execution strategy for large data.
SIZE_DEPENDENT_PLANS = (
    "bar_revision_history",
    "feed_correction_ages",
    "forecast_merge_actions",
    "forecast_revisions",
    "ingest_load_summary",
    "quarantine_quotes",
    "scan_csv_quotes",
)


def compare(spark, data_dir, name):
    assert_matches_sql(
        PLANS[name](spark, str(data_dir)), data_dir, SQL_STATEMENTS[name]
    )


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(spark, request):
    """Run the selected comparisons on one dataset concurrently, as small plans are latency-bound."""
    data_dir = request.getfixturevalue(f"{request.param}_dataset")
    selected_plans = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_plan_matches_sql
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(compare, spark, data_dir, name)
            for name in sorted(selected_plans)
        }


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_PLANS)
def test_plan_matches_sql_with_large_data_strategy(
    spark, odd_dataset, as_if_large, name
):
    compare(spark, odd_dataset, name)
