"""Test that every job with a DuckDB reference query returns exactly the same rows as that query."""

from importlib import import_module
from importlib.util import find_spec

from monthwise.cli import discover_jobs
from tests.support import assert_same_rows, parametrize_jobs


def sql_of(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


@parametrize_jobs(*filter(sql_of, discover_jobs().values()))
def test_job_matches_reference_sql(dataset, job, result):
    assert_same_rows(result, dataset.sql(sql_of(job)))
