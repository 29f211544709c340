"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from ebbtide.plans import find_job
from ebbtide.plans import sql as reference
from oracle import assert_same, duckdb_frame

NAMES = reference.available()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    got = find_job(name)(spark, data_dir).toPandas()
    expected = duckdb_frame(reference.reference_sql(name), data_dir)
    assert_same(got, expected)
