import pytest

from playmart.llm.__main__ import main
from playmart.llm.expected import ARCHIVED_PAGES, BENCHMARK_OVERLAP
from tests.llm.corpus import assert_same_rows, fetch_sql_rows

STATEMENTS = {"archived_pages": ARCHIVED_PAGES, "benchmark_overlap": BENCHMARK_OVERLAP}


@pytest.mark.parametrize("job", STATEMENTS)
def test_cli_job_output_matches_reference_sql(spark, small_dir, tmp_path, job):
    main([job, small_dir, str(tmp_path / "report")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")),
        fetch_sql_rows(small_dir, STATEMENTS[job]),
    )
