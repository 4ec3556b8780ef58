"""Every job with reference SQL returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import pytest

from obsflow import catalog
from obsflow.catalog_sql import BY_JOB

from .conftest import assert_same_rows, folder, spark_rows, sql_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("job", sorted(BY_JOB))
def test_job_matches_sql(spark, job, folder_name):
    data_dir = folder(folder_name)
    got_cols, got = spark_rows(getattr(catalog, job)(spark, data_dir))
    want_cols, want = sql_rows(data_dir, BY_JOB[job])
    assert got_cols == want_cols
    assert_same_rows(got, want)
