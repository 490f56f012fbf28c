"""Tests for classifying inputs as spent or pending. All hashes and addresses are synthetic."""

import pytest

from chainloom import schemas
from chainloom.ledger import Ledger
from chainloom.plans import ingest
from chainloom.plans.workspace import create_empty_ledger
from chainloom.rules import Rules
from chainloom.store.tables import ConstraintError
from tests.builders import frame
from tests.comparing import collect_sorted_rows


def ingest_rows(
    ledger: Ledger, outputs: list[tuple], inputs: list[tuple]
) -> tuple[list, list]:
    """Ingest the outputs and inputs, then return the resulting spent and pending rows."""
    with ledger.transaction() as transaction:
        before = transaction.mark()
        transaction.carry_over(
            outputs=frame(ledger.spark, outputs, schemas.OUTPUTS),
            inputs=frame(ledger.spark, inputs, schemas.INPUTS),
        )
        ingest.update_derived_tables(transaction, before)
    spent_df = ledger.read("spent").select("index", "address", "value")
    return collect_sorted_rows(spent_df), collect_sorted_rows(
        ledger.read("pending").select("index")
    )


def test_populates_spent_and_pending_in_a_single_scan(spark, passes_over):
    ledger = create_empty_ledger(spark, Rules.FOLLOW)
    inputs = [(b"s", 0, b"paid", 0), (b"s", 1, b"late", 0)]
    assert ingest_rows(ledger, [(5, 0, "A", b"paid")], inputs) == (
        [(0, "A", 5)],
        [(1,)],
    )
    assert [
        passes_over(f"{ledger.path}/{name}/") for name in ("outputs", "inputs")
    ] == [1, 1]


def test_handles_null_duplicate_and_updated_rows(spark):
    ledger = create_empty_ledger(spark, Rules.FOLLOW)
    assert ingest_rows(ledger, [], []) == ([], [])

    outputs = [
        *[(5, 0, "B", b"paid")] * 2,
        (1, 0, None, b"paid"),
        (None, 0, "A", b"no value"),
        (2, 0, "A", None),
        (2, None, "A", b"paid"),
        (3, -1, "", b"negative"),
    ]
    inputs = [
        *[(b"s", 0, b"paid", 0)] * 2,
        *[(b"s", 1, b"no value", 0)] * 2,
        (b"s", 2, b"unknown", 0),
        (b"s", 3, b"negative", -1),
        (b"s", 4, bytes(32), -1),
        (b"s", 5, b"paid", None),
        (b"s", 6, None, None),
    ]
    expected_spent = [(0, "B", 5), (0, "B", 5), (3, "", 3)]
    assert ingest_rows(ledger, outputs, inputs) == (expected_spent, [(1,), (1,), (2,)])

    late_outputs = [(7, 0, "A", b"paid"), (4, 0, "C", b"no value")]
    expected_spent = [(0, "A", 7), (0, "A", 7), (1, "C", 4), (1, "C", 4), (3, "", 3)]
    assert ingest_rows(ledger, late_outputs, []) == (expected_spent, [(2,)])
    with pytest.raises(ConstraintError, match="1 rows for pending"):
        ingest_rows(ledger, [], [(b"s", 7, None, 0)])
