"""Test data quality checks and audits against reference SQL. The edge-case extracts trigger every check."""

import shutil

import pytest

from starmart.loads.rebuild import rebuild_warehouse
from starmart.quality import extracts, files, master_data, sales_lines
from tests.support import (
    assert_df_equal,
    discover_jobs,
    run_reference_sql,
    collect_tuples,
)


@pytest.mark.parametrize(
    "check", discover_jobs(extracts, files, sales_lines, master_data)
)
def test_check_matches_reference_sql(spark, awkward, empty, check):
    expected = run_reference_sql(awkward, check.__name__)
    assert expected.num_rows > 0
    assert_df_equal(check(spark, awkward), expected)
    assert_df_equal(check(spark, empty), run_reference_sql(empty, check.__name__))
