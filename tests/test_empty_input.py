"""Check that jobs return empty results instead of failing on empty input tables."""

from windrun.cli import find_jobs
from windrun.parallel import map_concurrently

# These jobs emit summary rows even when every count is zero.
FIXED_ROW_COUNTS = {"stage_audit": 12, "runs_regressor_evaluate": 1}


def test_all_jobs_handle_empty_tables(spark, empty_dir):
    jobs = {name: job for name, job in find_jobs().items() if name != "import_feed"}
    row_counts = map_concurrently(
        spark, lambda name: len(jobs[name](spark, empty_dir).collect()), jobs
    )
    assert row_counts == dict.fromkeys(jobs, 0) | FIXED_ROW_COUNTS
