"""Tests that results are unchanged when shuffle output is lost mid-run, as happens on executor failure."""

import threading
from contextlib import contextmanager

from tests.compare import assert_same_rows
from windrun.parallel import map_concurrently
from windrun.plans import audits, estimates, listings, markets, picks

# Together, these jobs cover salting, range blocks, checkpoints, hash-based sampling and seeded resampling.
JOBS = [
    markets.line_movement,
    listings.odds_by_start_time,
    audits.duplicate_row_audit,
    picks.stratified_split,
    estimates.bootstrap_wind_intervals,
]


@contextmanager
def losing_shuffle_output(spark, losses=10, seconds_apart=0.7):
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(losses):
            if not stop_event.wait(seconds_apart):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def test_stage_retries_produce_same_rows(spark, medium_dir, configure, unmerged):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected = map_concurrently(
        spark, lambda job: job(spark, medium_dir).collect(), JOBS
    )
    with losing_shuffle_output(spark):
        actual = map_concurrently(
            spark, lambda job: job(spark, medium_dir).collect(), JOBS
        )
    for job in JOBS:
        assert_same_rows(actual[job], expected[job])
