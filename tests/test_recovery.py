"""Tests that salting, partitioning and streaming state give the same results when recomputed."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymart.jobs import discover_jobs
from tests.support import assert_crosschecks, settings

# Spark aborts a stage on its fourth failure.
MAX_FAILURES = 3


def lose_shuffle_output(spark, finished):
    """Simulate worker loss by unregistering all shuffle output while stages are running."""
    context = spark._jsc.sc()
    host = context.env().blockManager().blockManagerId().host()
    tracker = spark.sparkContext.statusTracker()
    interrupted = set()
    while len(interrupted) < MAX_FAILURES and not finished.wait(0.005):
        for stage in filter(
            None, map(tracker.getStageInfo, tracker.getActiveStageIds())
        ):
            if (
                stage.stageId not in interrupted
                and 0 < stage.numCompletedTasks < stage.numTasks / 2
            ):
                context.dagScheduler().workerRemoved(
                    "worker", host, "a loss made up for the test"
                )
                interrupted.add(stage.stageId)
                break
    return interrupted


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    ["enrich_locations", "customer_revenue_concentration", "stream_daily_revenue"],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, name):
    finished = threading.Event()
    with settings(
        spark, {"spark.sql.shuffle.partitions": "64"}
    ), ThreadPoolExecutor() as pool:
        fault_injection = pool.submit(lose_shuffle_output, spark, finished)
        try:
            assert_crosschecks(
                discover_jobs()[name](spark, sample_dir), sample_dir, name
            )
        finally:
            finished.set()
    if not fault_injection.result():
        pytest.skip("no stage ran long enough to be interrupted")
