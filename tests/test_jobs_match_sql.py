"""Tests that compare job output with the reference SQL statement, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from zonetrail.plans.catalog import JOBS
from zonetrail.plans.sql import has_statement, load_statement


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def running(request, spark, strained_spark, samples, awkward_dir, empty_dir):
    """Yield the data directory and a future per selected job. Jobs run concurrently as each leaves most cores idle."""
    session, data_dir = {
        "sample": (spark, str(samples / "sf0.001")),
        "awkward": (strained_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }[request.param]
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["running"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield data_dir, {
        name: pool.submit(lambda job: job(session, data_dir).toArrow(), JOBS[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if has_statement(name)])
def test_job_matches_reference_sql(running, name):
    data_dir, futures = running
    assert_matches_sql(futures[name].result(), load_statement(name), data_dir)
