"""Tests that every plan with reference SQL returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from varve.plans import all_plans, get_reference_sql

PLANS = {name: plan for name, plan in all_plans().items() if get_reference_sql(plan)}


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir):
    return {"sample": data_root / "sf0.001", "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected plans, run concurrently because they mostly wait on tables this small."""

    def run_plan(name, tables):
        result_df = PLANS[name](spark, str(folders[tables]))
        return result_df.dtypes, result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_plan, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_reference_sql(results, folders, name, tables):
    dtypes, rows = results[name, tables].result()
    assert rows, "an empty result would prove nothing"
    assert_matches_sql(dtypes, rows, get_reference_sql(PLANS[name]), folders[tables])
