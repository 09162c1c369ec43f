"""Check that every job with a reference SQL query returns the same rows as DuckDB."""

import importlib
import importlib.util

import pytest

from adweave.cli import load_jobs
from tests import hostile
from tests.support import TableWriter, assert_matches_sql


def _find_jobs_with_reference_sql():
    for name, job in load_jobs().items():
        sql_module_name = job.__module__.rpartition(".")[0] + ".expected_sql"
        if importlib.util.find_spec(sql_module_name):
            if sql := getattr(
                importlib.import_module(sql_module_name), name.upper(), None
            ):
                yield pytest.param(job, sql, id=name)


JOBS_WITH_REFERENCE_SQL = list(_find_jobs_with_reference_sql())


@pytest.fixture(scope="module")
def hostile_dir(spark, tmp_path_factory) -> str:
    tables = TableWriter(tmp_path_factory.mktemp("hostile"))
    hostile.populate_tables(tables)
    return tables.dir


@pytest.mark.parametrize("job, sql", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_sql_on_edge_cases(spark, hostile_dir, job, sql):
    assert_matches_sql(job(spark, hostile_dir), hostile_dir, sql)


@pytest.mark.parametrize("job, sql", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_sql_on_sample_data(spark, samples, job, sql):
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
