"""Streaming jobs produce the same tables regardless of batch boundaries, restarts and crashes."""

import pytest
from pyspark.errors import StreamingQueryException

from chainloom import catalog, sqlfiles
from chainloom.plans.workspace import create_empty_ledger, create_store
from chainloom.rules import Rules
from chainloom.schemas import FEED
from chainloom.streaming.job import StreamJob
from chainloom.streaming.keeping import BalanceUpdater
from chainloom.streaming.landing import read_landing_stream
from chainloom.streaming.loading import LedgerLoader
from chainloom.streaming.monitoring import HealthMonitor
from tests.builders import block, deliveries, write_landing_file, three_blocks, tx
from tests.comparing import (
    assert_matches_sql,
    collect_ledger_contents,
    collect_sorted_rows,
)

STREAMING_JOBS = {
    name: job
    for name, job in catalog.discover_jobs().items()
    if name.startswith("stream_")
}


def run_until_drained(job: StreamJob, landing_dir: str, **options) -> None:
    stream_df = read_landing_stream(job.store.spark, landing_dir)
    job.start(stream_df, until_drained=True, **options).awaitTermination()


def inject_failure_after(monkeypatch, job: StreamJob, step: str) -> None:
    """Patch the job method named `step` to raise a simulated failure after it completes."""
    original_method = getattr(job, step)

    def run_then_fail(*args) -> None:
        original_method(*args)
        raise RuntimeError("power cut")

    monkeypatch.setattr(job, step, run_then_fail)


@pytest.mark.parametrize("name", sorted(STREAMING_JOBS))
def test_extra_batches_and_restarts_do_not_change_results(spark, tangled_dir, name):
    result_df = STREAMING_JOBS[name](spark, tangled_dir, parts=4)
    assert_matches_sql(result_df, sqlfiles.load_statement(name), tangled_dir)


@pytest.mark.parametrize("step", ["apply", "after_commit"])
def test_batch_is_applied_exactly_once_despite_crash_before_or_after_commit(
    spark, tmp_path, monkeypatch, step
):
    first, second, third = deliveries(*three_blocks())
    updater = BalanceUpdater(create_store(spark, "a"))
    monitor = HealthMonitor(create_store(spark, "b"))
    landing_dir = write_landing_file(tmp_path, [first], FEED)
    for job in (updater, monitor):
        inject_failure_after(monkeypatch, job, step)
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_until_drained(job, landing_dir)
    monkeypatch.undo()

    write_landing_file(tmp_path, [second, third], FEED)
    for job in (updater, monitor):
        run_until_drained(job, landing_dir)
    balances = dict(
        collect_sorted_rows(updater.store.read("balances").select("address", "balance"))
    )
    assert balances == {"A": 20, "B": 80, "C": 0, "D": 0, "E": 50, "F": 0}
    assert [row[1:5] for row in collect_sorted_rows(monitor.hours())] == [
        (2, 0, 2, 3),
        (1, 0, 1, 3),
    ]


def test_running_loader_refreshes_views_and_backlog(spark, tmp_path):
    oldest, middle, newest = three_blocks()
    ledger = create_empty_ledger(spark, Rules.FOLLOW)
    landing_dir = write_landing_file(tmp_path, deliveries(newest), FEED)
    query = LedgerLoader(ledger).start(
        read_landing_stream(spark, landing_dir), every_seconds=0.2
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(spark.table("accounts")) == [("F", 0)]
        assert ledger.snapshot().properties["backlog"] == 2

        write_landing_file(
            tmp_path, deliveries(oldest, middle, middle, first_id=2), FEED
        )
        query.processAllAvailable()
        assert collect_sorted_rows(spark.table("accounts")) == [
            ("A", 20),
            ("C", 0),
            ("F", 0),
        ]
        assert ledger.snapshot().properties["backlog"] == 0
    finally:
        query.stop()


def test_replay_is_idempotent_and_rebuilds_wiped_ledger(spark, tmp_path):
    rows = deliveries(*three_blocks(), block(3))
    landing_dir = write_landing_file(tmp_path / "landing", rows + rows, FEED)
    ledger = create_empty_ledger(spark, partition=True)
    run_until_drained(LedgerLoader(ledger), landing_dir)
    initial_contents = collect_ledger_contents(ledger)
    assert len(initial_contents["blocks"]) == 3

    run_until_drained(
        LedgerLoader(ledger), landing_dir, checkpoint=str(tmp_path / "fresh")
    )
    assert collect_ledger_contents(ledger) == initial_contents

    ledger.wipe()
    ledger.create()
    run_until_drained(LedgerLoader(ledger), landing_dir)
    assert collect_ledger_contents(ledger) == initial_contents


def test_duplicate_txid_with_lower_address_updates_spend(spark, tmp_path):
    ledger = create_empty_ledger(spark, Rules.FOLLOW)
    blocks = [
        block(0, tx("t", [], [(5, "M")]), tx("s", [("t", 0)], [])),
        block(1, tx("t", [], [(9, "A")])),
    ]
    for row, expected in zip(deliveries(*blocks), [("M", 5), ("A", 9)]):
        run_until_drained(
            LedgerLoader(ledger), write_landing_file(tmp_path, [row], FEED)
        )
        assert collect_sorted_rows(spark.table("spent").select("address", "value")) == [
            expected
        ]
