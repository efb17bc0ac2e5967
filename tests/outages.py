"""Fault injection helpers that simulate worker loss during a job, within the limits of a local Spark session."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_rows


def assert_recovers_from_worker_loss(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> None:
    """Assert that a job returns the same rows when worker loss forces Spark to retry some of its stages."""
    tracker = spark.sparkContext.statusTracker()
    baseline_rows = _collect_rounded_rows(job())
    # The failure may be injected too late to trigger a stage retry, so repeat until one occurs.
    for _ in range(10):
        with _simulate_worker_loss(spark) as targeted_job_ids:
            assert_rows_equal(_collect_rounded_rows(job()), baseline_rows)
        stage_ids = [
            stage_id
            for job_info in map(tracker.getJobInfo, targeted_job_ids)
            if job_info
            for stage_id in job_info.stageIds
        ]
        if any(
            stage and stage.currentAttemptId
            for stage in map(tracker.getStageInfo, stage_ids)
        ):
            return
    raise AssertionError("no stage had to run again")


@contextmanager
def _simulate_worker_loss(spark: SparkSession) -> Iterator[set[int]]:
    """Report the worker holding all shuffle files as lost, once per Spark job. Yield the targeted job IDs."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()
    targeted_job_ids = set()

    def inject_failures() -> None:
        while not stop_event.wait(0.005):
            if new_job_ids := set(tracker.getActiveJobsIds()) - targeted_job_ids:
                targeted_job_ids.update(new_job_ids)
                context.dagScheduler().workerRemoved("worker", host, "lost on purpose")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield targeted_job_ids
        finally:
            stop_event.set()
    future.result()


def _collect_rounded_rows(df: DataFrame) -> list[dict]:
    """Collect rows with double columns rounded, since a retried stage may sum values in a different order."""
    return collect_rows(
        df.withColumns(
            {name: F.round(name, 4) for name, dtype in df.dtypes if dtype == "double"}
        )
    )
