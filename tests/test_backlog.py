"""Test follower cycles that share one output lookup. All hashes and addresses are synthetic."""

from pathlib import Path

import pytest

from chainloom.plans import follow
from chainloom.plans.follow import Follower
from chainloom.plans.workspace import create_imported_ledger
from chainloom.rules import Rules
from chainloom.schemas import BLOCK_REPLIES, TX_REPLIES
from tests import builders
from tests.builders import block, digest, frame, write_landing_file, reply, tx
from tests.comparing import collect_sorted_rows


def write_block_replies(landing_dir: Path, *blocks: dict) -> tuple[str, str]:
    block_replies = [
        reply(n, builders.summary_body(b), b["height"]) for n, b in enumerate(blocks)
    ]
    tx_replies = [
        reply(n, builders.tx_body(b, b["txs"][0])) for n, b in enumerate(blocks)
    ]
    return write_landing_file(
        landing_dir / "b", block_replies, BLOCK_REPLIES
    ), write_landing_file(landing_dir / "t", tx_replies, TX_REPLIES)


@pytest.fixture
def follower(spark, tmp_path) -> Follower:
    """Create a follower whose backlog spends both stored and new outputs.

    The last block reuses a stored txid with a new output.
    """
    outputs = [
        *[(5, 0, "B", digest("again"))] * 2,
        (1, 0, None, digest("again")),
        (2, 0, "A", None),
        (6, 0, "C", digest("old")),
        (7, 0, "D", digest("other")),
    ]
    dataset = builders.write_dataset(tmp_path, outputs=outputs)
    sources = write_block_replies(
        tmp_path,
        block(0, tx("t0", [("again", 0)], [(4, "E")])),
        block(1, tx("t1", [("t0", 0), ("old", 0)], [])),
        block(2, tx("again", [], [(9, "A")])),
    )
    return Follower(
        create_imported_ledger(spark, dataset, Rules.FOLLOW, with_spent=False), *sources
    )


def read_spent_rows(follower: Follower) -> list[tuple]:
    follower.run(1, pause_seconds=0, until_caught_up=True, growing=True)
    return collect_sorted_rows(follower.ledger.read("spent").select("address", "value"))


def test_growing_cycles_scan_stored_outputs_once(follower, passes_over):
    assert read_spent_rows(follower) == [("A", 9), ("C", 6), ("E", 4)]
    assert passes_over("stored_outputs") == 1


def test_block_arriving_after_lookup_resolves_spent_output(
    follower, tmp_path, monkeypatch
):
    late_block = block(3, tx("t3", [("other", 0)], []))
    monkeypatch.setattr(
        follow, "sleep", lambda _: write_block_replies(tmp_path, late_block)
    )
    assert read_spent_rows(follower) == [("A", 9), ("C", 6), ("D", 7), ("E", 4)]


def test_output_deleted_after_lookup_is_not_spent(spark, follower, monkeypatch):
    def delete_output(_):
        with follower.ledger.transaction() as transaction:
            transaction.delete(
                outputs=frame(spark, [(digest("old"),)], "tx_hash binary")
            )

    monkeypatch.setattr(follow, "sleep", delete_output)
    assert read_spent_rows(follower) == [("A", 9), ("E", 4)]
