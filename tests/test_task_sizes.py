"""Jobs over narrow rows scale by task count rather than task size as their input grows."""

import random
import uuid

import pytest

from loopledger import session
from loopledger.plans import history, quality, store


@pytest.fixture
def most_tasks(spark, tables, monkeypatch):
    """Return a function that runs a job on N release rows with tiny tasks and reports the max tasks in any stage."""
    monkeypatch.setattr(session, "NARROW_BYTES_PER_TASK", 4096, raising=False)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def measure_max_tasks(job, num_rows):
        ids = random.Random(num_rows).sample(range(10**12), num_rows)
        data_dir = tables(
            detector_versions=[(n, "2015-01-01") for n in ids],
            detector_districts=[(n, 4) for n in ids[:9]],
        )
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        try:
            assert job(spark, data_dir).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(group_id)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        return max(
            info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
        )

    return measure_max_tasks


def test_small_tasks_preserves_lower_limits_and_restores_config(spark, configure):
    scan_key = "spark.sql.files.maxPartitionBytes"
    broadcast_key = "spark.sql.autoBroadcastJoinThreshold"
    configure({scan_key: "1g", broadcast_key: "-1"})
    original_conf = spark.conf.getAll
    with pytest.raises(OSError, match="stopped"), session.small_tasks(spark.range(1)):
        assert (spark.conf.get(scan_key), spark.conf.get(broadcast_key)) == (
            str(session.NARROW_BYTES_PER_TASK),
            "-1",
        )
        raise OSError("stopped")
    assert spark.conf.getAll == original_conf


def test_imputation_progress_task_count_scales_with_releases(most_tasks):
    assert most_tasks(store.imputation_progress, 20_000) >= 2 * most_tasks(
        store.imputation_progress, 2000
    )


def test_integrity_report_task_count_scales_with_releases(most_tasks):
    assert most_tasks(quality.source_integrity_report, 20_000) >= 2 * most_tasks(
        quality.source_integrity_report, 2000
    )


def test_upsert_task_count_scales_with_releases(most_tasks):
    assert most_tasks(history.upsert_releases, 20_000) >= 2 * most_tasks(
        history.upsert_releases, 2000
    )
