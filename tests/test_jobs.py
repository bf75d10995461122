"""End-to-end job tests, checked against reference SQL wherever the result can be expressed in SQL."""

import json

import pytest

from playmart.jobs import JOBS
from playmart.schema import STAR_TABLES
from tests.compare import SQL, assert_matches_sql
from tests.plans import find_plan_antipatterns

JOBS_WITH_SQL = [name for name in JOBS if name in SQL]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, small_dir, name):
    assert_matches_sql(JOBS[name](spark, small_dir), name, small_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_edge_cases_without_plan_antipatterns(
    spark, awkward_dir, written, name
):
    result_df = JOBS[name](spark, awkward_dir)
    assert find_plan_antipatterns(*written, result_df) == []
    assert_matches_sql(result_df, name, awkward_dir)


def test_dimension_preview_includes_null_columns(spark, awkward_dir):
    columns = {table.name: list(table.columns) for table in STAR_TABLES}
    for row in JOBS["dimension_preview"](spark, awkward_dir).collect():
        assert list(json.loads(row.row_json)) == columns[row.table_name]
