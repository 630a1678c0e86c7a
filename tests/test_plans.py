"""Compare jobs with their reference SQL on plant and edge-case data, and run them on empty tables."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tagstream.plans.index import all_plans, get_reference_sql
from tagstream.session import settings
from tests.compare import assert_same_rows, run_sql
from tests.plans import on_execution, get_physical_plan
from tests.plant import LOW_THRESHOLD_SETTINGS, write_plant

PLANS = all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
JOB_SETTING = "tests.job"


@pytest.fixture(scope="module")
def empty_plant(tmp_path_factory):
    return write_plant(tmp_path_factory.mktemp("empty_plant"))


@pytest.fixture(scope="module")
def outcome(request, session):
    """Yield a lookup of each job's rows and the forbidden operators in DataFrames it wrote or returned.

    The selected jobs run concurrently, each in its own session. The datasets are so small that a
    single job would use only one core.
    """
    forbidden_by_job = defaultdict(set)

    def record_forbidden_operators(df) -> None:
        plan = get_physical_plan(df)
        job = df.sparkSession.conf.get(JOB_SETTING, None)
        forbidden_by_job[job].update(
            operator for operator in FORBIDDEN_OPERATORS if operator in plan
        )

    def run_job(name: str, data_dir: str, overrides: dict):
        spark = session.newSession()
        with settings(spark, overrides | {JOB_SETTING: name}):
            return PLANS[name](spark, data_dir).toArrow(), forbidden_by_job[name]

    pool, futures = ThreadPoolExecutor(5), {}
    with on_execution(record_forbidden_operators):
        for item in request.session.items:
            if item.module is request.module:
                name, plant = (
                    item.callspec.params["name"],
                    item.callspec.params["plant"],
                )
                overrides = LOW_THRESHOLD_SETTINGS if plant == "odd_plant" else {}
                futures[name, plant] = pool.submit(
                    run_job, name, request.getfixturevalue(plant), overrides
                )
        yield lambda name, plant: futures[name, plant].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
@pytest.mark.parametrize("plant", ["small_plant", "odd_plant"])
def test_output_matches_reference_sql(request, outcome, plant, name):
    actual, forbidden_operators = outcome(name, plant)
    expected = run_sql(get_reference_sql(PLANS[name]), request.getfixturevalue(plant))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert not forbidden_operators


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("plant", ["empty_plant"])
def test_empty_tables_produce_no_rows(outcome, plant, name):
    actual, _ = outcome(name, plant)
    assert actual.num_rows == 0
