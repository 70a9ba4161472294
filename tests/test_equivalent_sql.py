"""Compare jobs with their equivalent SQL in DuckDB. Each query is the constant named after its job in uppercase."""

import importlib
import pkgutil

import pytest

import yearfit
from tests.compare import assert_matches_sql
from yearfit.cli import JOBS

SQL_BY_JOB = {
    name.lower(): sql
    for module in pkgutil.walk_packages(yearfit.__path__, "yearfit.")
    if module.name.endswith("_sql")
    for name, sql in vars(importlib.import_module(module.name)).items()
    if name.isupper() and name.lower() in JOBS
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_equivalent_sql(sample_result, sample_dir, name):
    assert_matches_sql(sample_result(name), SQL_BY_JOB[name], sample_dir)
