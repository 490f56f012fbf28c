"""Chain reorganizations on an imported ledger. All hashes and addresses are synthetic."""

import pytest

from chainloom.ledger import Ledger
from chainloom.plans.reorganization import replace_blocks
from chainloom.plans.workspace import create_imported_ledger
from chainloom.rules import Rules
from chainloom.schemas import FEED
from chainloom.sources.feed import get_latest_valid_deliveries
from tests.builders import block, deliveries, digest, frame, tx, write_dataset
from tests.comparing import collect_sorted_rows

FUNDS, LOST, SHARED, HEIR = map(digest, ["funds", "lost", "shared", "heir"])
BLOCKS = [(height, digest(height), FUNDS, 500) for height in range(3)]


@pytest.fixture
def ledger(spark, tmp_path) -> Ledger:
    """Height 1 has a duplicated transaction and another that also appears with a null block_id."""
    tx_heights = [
        (FUNDS, 0),
        (LOST, 1),
        (LOST, 1),
        (SHARED, 1),
        (SHARED, None),
        (HEIR, 2),
    ]
    tables = {
        "blocks": BLOCKS,
        "trxs": [(txid, 1, 1, 100, False, None, height) for txid, height in tx_heights],
        "outputs": [
            (9, 0, "A", FUNDS),
            *[(8, 0, "B", LOST)] * 2,
            (None, 1, None, LOST),
            (7, 0, "C", SHARED),
            (6, 0, "D", None),
        ],
        "inputs": [*[(LOST, 0, FUNDS, 0), (HEIR, 0, LOST, 0)] * 2, (HEIR, 1, FUNDS, 0)],
    }
    return create_imported_ledger(
        spark, write_dataset(tmp_path, **tables), Rules.FOLLOW
    )


def replace_height_one(ledger: Ledger) -> int:
    fork_rows = deliveries(block(1, tx("rival", [], [(5, "E")])))
    return replace_blocks(
        ledger, get_latest_valid_deliveries(frame(ledger.spark, fork_rows, FEED))
    )


def test_reorg_scans_once_for_rows_to_delete(ledger, passes_over):
    assert replace_height_one(ledger) == 1
    # Three scans: find the rows, find other rows with the same keys, and rewrite their files.
    # The outputs table needs a fourth scan to resolve the new block's spends.
    assert [
        passes_over(f"stored_{name}") for name in ("trxs", "outputs", "inputs")
    ] == [3, 4, 3]


def test_reorg_preserves_null_keys_and_duplicate_rows(ledger):
    assert [replace_height_one(ledger), replace_height_one(ledger)] == [1, 0]
    assert collect_sorted_rows(ledger.read("trxs").select("block_id")) == [
        (None,),
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(ledger.read("outputs").select("address")) == [
        ("A",),
        ("C",),
        ("D",),
        ("E",),
    ]
    assert collect_sorted_rows(ledger.views()["spent"]) == [(HEIR, 1, "A", 9)]
    assert collect_sorted_rows(ledger.read("pending")) == [(HEIR, 0, LOST, 0)] * 2
    assert ledger.snapshot().row_count("spent") == 1


def test_reorg_replaces_block_when_other_tables_are_empty(spark, tmp_path):
    data_dir = write_dataset(tmp_path, blocks=BLOCKS)
    ledger = create_imported_ledger(spark, data_dir, Rules.FOLLOW, tables=["blocks"])
    assert replace_height_one(ledger) == 1
    assert collect_sorted_rows(ledger.read("outputs").select("address")) == [("E",)]
