"""Every job with reference SQL returns the same rows as DuckDB running it
over the same landed tables, on the small scale and on the odd-rows copy."""

import os

import pytest

from orderstar import jobs
from orderstar.plans.reference import reference_names, reference_sql
from tests.compare import assert_same_rows, duckdb_result

# Coordinates are rounded to 4 decimals and either neighbour of a half-way
# mean is acceptable; DuckDB averages decimals as doubles.
ABS_TOL = {"dim_geography": 1.01e-4, "conformed_geography": 1.01e-4}


def _job(name):
    return getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    expected = duckdb_result(path, reference_sql(name))
    assert_same_rows(_job(name)(spark, path), expected, abs_tol=ABS_TOL.get(name, 0.0))
