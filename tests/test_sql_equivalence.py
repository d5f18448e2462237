"""Check that every job with a reference SQL query matches it on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from footcast.cli import discover_jobs
from tests.support import assert_same_table, physical_plan, run_sql

# Physical operators whose cost grows with the product of two table sizes, or that call Python once per row.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def find_jobs_with_sql():
    """Yield a (job, SQL) test case for each job whose uppercased name is a constant in its sibling ``_sql`` module."""
    for name, job in discover_jobs().items():
        sql_module_name = f"{job.__module__}_sql"
        if find_spec(sql_module_name) and (
            sql := getattr(import_module(sql_module_name), name.upper(), None)
        ):
            yield pytest.param(job, sql, id=name)


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected cases concurrently, since query planning dominates runtime on tables this small."""

    def run_job(job, data_dir):
        result_df = job(spark, data_dir)
        return result_df.toArrow(), physical_plan(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (c["job"], c["tables"]): pool.submit(
            run_job, c["job"], request.getfixturevalue(c["tables"])
        )
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(("job", "sql"), list(find_jobs_with_sql()))
def test_job_matches_reference_sql(runs, request, job, sql, tables):
    actual_table, plan = runs.pop((job, tables)).result()
    assert_same_table(actual_table, run_sql(request.getfixturevalue(tables), sql))
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
