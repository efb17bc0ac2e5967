"""Tests that repeated shuffle file loss does not affect jobs that write data or number rows across partitions."""

import pytest

from loopledger.plans import network, syncs
from tests.outages import assert_recovers_from_worker_loss


@pytest.mark.parametrize("job", [syncs.sync_documents, network.corridor_neighbors])
def test_worker_loss_does_not_change_results(spark, samples, as_if_large, job):
    assert_recovers_from_worker_loss(
        spark, lambda: job(spark, str(samples / "sf0.001"))
    )
