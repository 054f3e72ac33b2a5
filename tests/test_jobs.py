"""Run every job on realistic, edge-case and empty datasets, comparing against its reference SQL where available."""

import importlib
import importlib.util
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from brokerbook.jobs import discover_jobs
from tests.building import LOW_LIMITS_CONF, settings
from tests.comparing import assert_matches_sql, get_physical_plan

JOBS = discover_jobs()


def get_job_sql(name: str) -> str | None:
    package = JOBS[name].__module__.rpartition(".")[0]
    if importlib.util.find_spec(f"{package}.sql") is None:
        return None
    return getattr(
        importlib.import_module(f"{package}.sql"), f"{name.upper()}_SQL", None
    )


def check_job(spark: SparkSession, book: str, name: str) -> None:
    result_df = JOBS[name](spark, book)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(result_df),
    )
    if reference_sql := get_job_sql(name):
        assert_matches_sql(result_df, book, reference_sql)
    else:
        result_df.collect()


@pytest.fixture(scope="module", params=["small_book", "awkward_book", "empty_book"])
def checks(request, spark) -> Iterator[dict[str, Future]]:
    """Yield a future for each selected job's check on one dataset.

    Query planning dominates the runtime on such small inputs, so the checks run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        case["name"] for case in selected_cases if case["checks"] == request.param
    ]
    with settings(
        spark, LOW_LIMITS_CONF if request.param == "awkward_book" else {}
    ), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(check_job, spark, data_dir, name) for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job(checks, name):
    checks[name].result()
