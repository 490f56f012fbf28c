"""Test report jobs on small synthetic tables against manually calculated expected rows.

Hashes are abbreviated as single letters. The ledger includes a coinbase and a payment that are each
stored twice, a multi-address output, duplicate rows, an output spent by three transactions, nulls,
and addresses that differ only in case or by a trailing space.
"""

import string
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from chainloom import catalog
from chainloom.functions.hashes import NULL_HASH
from tests import builders
from tests.builders import (
    block,
    deliveries,
    reply,
    summary_body,
    tx,
    tx_body,
    write_dataset,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

HASHES = {letter: bytes([ord(letter) + 0x60]) * 32 for letter in string.ascii_lowercase}
HASHES |= {"-": NULL_HASH, None: None}

BLOCKS = [
    (0, "p", "a", 100),
    (1, "q", "b", 200),
    (144, "r", "a", 300),
    (288, "s", "z", 400),
]
# Transaction hash, input count, output count, size and block height.
TRXS = [
    *[("a", 0, 2, 1, 0), ("a", 0, 2, 1, 144), ("b", 1, 1, 90, 1)],
    *[("c", 1, 2, 100, 1), ("c", 1, 2, 1, 144), ("d", 2, 1, 50, 144)],
    *[("e", 1, 2, 1, 288), ("f", 3, 2, 1, None)],
]
OUTPUTS = [
    *[("a", 0, "B", 30), ("a", 1, "A", 30), ("b", 0, "a", 50)],
    *[("c", 0, "D", 20), ("c", 0, "C", 18), ("c", 1, "A", 6), ("c", 1, "A", 6)],
    *[("d", 0, "A ", 21), ("e", 0, "B", 21), ("f", 0, "F", 7), ("f", 1, None, 9)],
    *[("y", 0, "A", None), (None, 0, "A", 5)],
]
INPUTS = [
    *[
        ("b", 0, "-", -1),
        ("c", 0, "a", 0),
        ("c", 0, "a", 0),
        ("d", 0, "c", 0),
        ("d", 1, "c", 1),
    ],
    *[
        ("e", 0, "a", 0),
        ("f", 0, "a", 0),
        ("f", 1, "b", 0),
        ("f", 2, "e", 1),
        ("f", 3, "e", 2),
    ],
    *[("f", 4, "y", 0), ("x", 0, "f", 1)],
]
LOOKUPS = [
    *[(1, None, None, "A", 143), (2, None, None, "A", 144), (3, None, None, "B", None)],
    *[(4, None, None, "b", 5), (5, f" {HASHES['c'].hex()} ", 1, None, None)],
    *[(6, HASHES["a"].hex().upper(), None, None, None), (7, "no hash", 0, None, None)],
]
WATCHLIST = [
    *[("A", "flagged"), ("A", "service"), ("C", "flagged"), ("C", "flagged")],
    *[("a", "flagged"), ("B", "Flagged"), (None, "flagged")],
]

SPENDING_BLOCK = block(6, tx("u", [("t", 0)], [(4, "BA"), (3, "AA"), (1, "")]))
FUNDING_BLOCK = block(5, tx("t", [], [(8, "E"), (2, "F")]))
DUPLICATE_TX_BLOCK = block(2, tx("t", [], [(8, "E"), (9, "G")]))
COMPETING_BLOCK = block(6, tx("v", [], [(50, "A")]), name="rival")
UNSTORED_BLOCK = block(1, tx("w", [], []))
FEED = deliveries(
    SPENDING_BLOCK,
    COMPETING_BLOCK,
    block(5),
    FUNDING_BLOCK,
    SPENDING_BLOCK,
    DUPLICATE_TX_BLOCK,
    UNSTORED_BLOCK,
    COMPETING_BLOCK,
)

COMPLETE_BLOCK = block(7, tx("t", [], []), tx("u", [], []), tx("t", [], []))
PARTIAL_BLOCK = block(8, tx("t", [], []), tx("v", [], []), tx("v", [], []))
BLOCK_REPLIES = [
    reply(1, "timed out", 7),
    reply(2, summary_body(COMPLETE_BLOCK), 7),
    reply(3, summary_body(PARTIAL_BLOCK), 8),
    reply(9, summary_body(COMPETING_BLOCK), 7),
]
TX_REPLIES = [
    reply(4, tx_body(COMPLETE_BLOCK, COMPLETE_BLOCK["txs"][0])),
    reply(5, tx_body(COMPLETE_BLOCK, COMPLETE_BLOCK["txs"][1])),
    reply(6, tx_body(COMPLETE_BLOCK, COMPLETE_BLOCK["txs"][1])),
    reply(7, tx_body(PARTIAL_BLOCK, PARTIAL_BLOCK["txs"][0])),
    reply(8, tx_body(COMPLETE_BLOCK, PARTIAL_BLOCK["txs"][1])),
]

# A four-step peel chain with a competing fifth spend, a chain broken by equal-value outputs, a mix,
# and a mix candidate with too few distinct addresses.
PATTERN_OUTPUTS = [
    *[(name, 0, "S", 90) for name in "abcdefgh"],
    *[(name, 1, name.upper(), 1 + index) for index, name in enumerate("abcdefg")],
    *[("a", 1, "Z", 1), ("h", 1, "H", 90)],
    *[
        ("m", index, address, 5 if index < 3 else 7)
        for index, address in enumerate("ABCDEF")
    ],
    *[("n", index, address, 5) for index, address in enumerate("AAB")],
]
PATTERN_INPUTS = [
    *[(name, 0, prev_tx, 0) for name, prev_tx in "az ba ba cb dc ec hd fh gf".split()],
    *[(name, index, "z", index + 1) for name in "mn" for index in range(3)],
]

EXPECTED_GINI = 2 * (7 + 2 * 21 + 3 * 21 + 4 * 30) / (4 * 79) - 5 / 4
NO_INPUT = (None, None)
NO_TRX = (None, None, None)
EXPECTED = {
    "transaction_fees": [("c", 1, 30, 26, 4, 0.04), ("d", 144, 26, 21, 5, 0.1)],
    "block_summary": [
        *[(0, 100, 1, 60, 0, 0, None), (1, 200, 2, 76, 1, 4, 0.04)],
        *[(144, 300, 3, 107, 2, 9, 0.07), (288, 400, 1, 21, 0, 0, None)],
    ],
    "miner_shares": [
        *[(0, "B", 1, 60, 0.5), (0, "a", 1, 50, 0.5)],
        *[(1, "B", 1, 60, 1.0), (2, "(unknown)", 1, 0, 1.0)],
    ],
    "address_statement": [
        *[
            ("A", 0, 30, 0, 30),
            ("A", 1, 6, 0, 36),
            ("A", 144, 0, 6, 30),
            ("A ", 144, 21, 0, 21),
        ],
        *[("B", 0, 30, 0, 30), ("B", 1, 0, 30, 0), ("B", 288, 21, 0, 21)],
        *[("C", 1, 20, 0, 20), ("C", 144, 0, 20, 0), ("a", 1, 50, 0, 50)],
    ],
    "balance_at_height": [(1, 2, 36), (2, 1, 30), (3, 1, 21), (4, 0, 0)],
    "utxo_growth": [
        (0, 2, 0, 2, 60),
        (1, 3, 1, 4, 106),
        (144, 1, 2, 3, 101),
        (288, 1, 0, 4, 122),
    ],
    "coin_days_destroyed": [
        (1, 1, 30, 1, 30e-8 / 144),
        (144, 2, 26, 143, 26e-8 * 143 / 144),
    ],
    "utxo_set": [
        *[("a", 1, "A", 30, 1, 0), ("d", 0, "A ", 21, 1, 144)],
        *[("e", 0, "B", 21, 1, 288), ("f", 0, "F", 7, 1, None)],
    ],
    "wealth_concentration": [
        *[
            (25, 1, 7, 7, 7, 7 / 79, EXPECTED_GINI),
            (50, 1, 21, 21, 21, 28 / 79, EXPECTED_GINI),
        ],
        *[
            (75, 1, 21, 21, 21, 49 / 79, EXPECTED_GINI),
            (100, 1, 30, 30, 30, 1.0, EXPECTED_GINI),
        ],
    ],
    "utxo_age_bands": [
        (-1, 1, 7, 1, 7 / 79),
        (0, 1, 21, 1, 21 / 79),
        (144, 2, 51, 2, 51 / 79),
    ],
    "period_activity": [(0, 3, 136, 4, 4, 3), (1, 1, 21, 3, 1, 4), (2, 1, 21, 1, 0, 5)],
    "address_cohorts": [(0, 0, 5, 1.0), (0, 2, 1, 0.2), (1, 0, 1, 1.0)],
    "double_spends": [
        ("a", 0, "c", 1, 3, 1),
        ("a", 0, "e", 288, 3, 2),
        ("a", 0, "f", None, 3, 3),
    ],
    "unresolved_inputs": [
        *[("f", 2, "e", 1, "no_address"), ("f", 3, "e", 2, "no_such_output")],
        *[("f", 4, "y", 0, "unknown_transaction"), ("x", 0, "f", 1, "incomplete_row")],
    ],
    "reconcile_store": [
        *[
            ("a", "repeated_txid", 1, 2),
            ("c", "repeated_txid", 1, 2),
            ("e", "output_count", 2, 1),
        ],
        *[("f", "input_count", 3, 5), ("f", "no_block", 1, 0)],
        *[(name, "no_transaction", 1, 0) for name in "xyz"],
    ],
    "spend_rule_differences": [("A", 12, 6, 6), ("D", 20, 0, 20)],
    "trace_flagged_funds": [("d", 1, "A"), ("f", 1, "a"), ("x", 2, "a")],
    "lookup_transaction": [
        *[
            (5, "trxs", height, 1, 2, None, None, None, *NO_INPUT)
            for height in (1, 144)
        ],
        *[
            (6, "trxs", height, 0, 2, None, None, None, *NO_INPUT)
            for height in (0, 144)
        ],
        *[
            (5, "outputs", *NO_TRX, *row, *NO_INPUT)
            for row in [(0, "D", 20), (0, "C", 18)]
        ],
        *[(5, "outputs", *NO_TRX, 1, "A", 6, *NO_INPUT)] * 2,
        *[
            (6, "outputs", *NO_TRX, *row, *NO_INPUT)
            for row in [(0, "B", 30), (1, "A", 30)]
        ],
        *[(5, "inputs", *NO_TRX, 0, None, None, "a", 0)] * 2,
    ],
    "lookup_spenders": [(5, "d", 1, 1), (6, "c", 0, 0), (6, "e", 0, 0), (6, "f", 0, 0)],
    "lookup_address": [
        *[
            ("A", "received", *row)
            for row in [("a", 1, 30), ("y", 0, None), (None, 0, 5)]
        ],
        *[("A", "received", "c", 1, 6), ("A", "spent", "c", 1, 6)] * 2,
        *[("B", "received", "a", 0, 30), ("B", "received", "e", 0, 21)],
        *[("B", "spent", "a", 0, 30)] * 4,
    ],
    "stream_utxo_set": [
        *[("t", 1, 2, 9, "G"), ("u", 0, 6, 4, "A")],
        *[("u", 1, 6, 3, "A"), ("u", 2, 6, 1, None)],
    ],
    "stream_watchlist_alerts": [
        (6, 0, "A", "u", 2, 7, True),
        (6, 0, "B", "u", 1, 4, False),
    ],
    "stream_fork_alerts": [
        (1, "block 1", "q", True, 7, 1),
        (6, "block 6rival", "block 6", False, 2, 2),
    ],
    "stream_assemble_blocks": [
        (
            7,
            "block 7",
            3,
            0,
            builders.START.replace(tzinfo=None) + timedelta(seconds=5 * 37),
        ),
        (8, "block 8", 3, 2, None),
    ],
}
EXPECTED_PATTERNS = {
    "equal_output_mixes": [("m", 7, 3, 3, 6)],
    "peel_chains": [
        (name, "a", n, 4, n, name.upper()) for n, name in enumerate("abcd", 1)
    ],
}

HASHED_NAMES = [*"tuvw", "block 6rival", *(f"block {height}" for height in range(9))]
NAMES_BY_HASH = {
    value.hex().upper(): name
    for name, value in [
        *HASHES.items(),
        *zip(HASHED_NAMES, map(builders.digest, HASHED_NAMES)),
    ]
    if name
}


def build_spend_tables(
    outputs: list[tuple], inputs: list[tuple]
) -> dict[str, list[tuple]]:
    return {
        "outputs": [
            (value, index, address, HASHES[name])
            for name, index, address, value in outputs
        ],
        "inputs": [
            (HASHES[name], index, HASHES[prev_tx], prev_index)
            for name, index, prev_tx, prev_index in inputs
        ],
    }


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    ledger_dir = write_dataset(
        tmp_path_factory.mktemp("worked"),
        blocks=[
            (height, HASHES[name], HASHES[coinbase], size)
            for height, name, coinbase, size in BLOCKS
        ],
        trxs=[
            (HASHES[name], *counts, None, None, height)
            for name, *counts, height in TRXS
        ],
        lookups=LOOKUPS,
        watchlist=WATCHLIST,
        feed=FEED,
        block_replies=BLOCK_REPLIES,
        tx_replies=TX_REPLIES,
        **build_spend_tables(OUTPUTS, INPUTS),
    )
    patterns_dir = tmp_path_factory.mktemp("patterns")
    write_dataset(patterns_dir, **build_spend_tables(PATTERN_OUTPUTS, PATTERN_INPUTS))

    def run_job(name: str) -> list[tuple]:
        data_dir = ledger_dir if name in EXPECTED else str(patterns_dir)
        return collect_sorted_rows(
            catalog.discover_jobs()[name](spark.newSession(), data_dir)
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_job, name) for name in EXPECTED | EXPECTED_PATTERNS
        }


@pytest.mark.parametrize("name", EXPECTED | EXPECTED_PATTERNS)
def test_job_returns_expected_rows(results, name):
    actual = [
        tuple(NAMES_BY_HASH.get(value, value) for value in row)
        for row in results[name].result()
    ]
    assert_same_rows(actual, (EXPECTED | EXPECTED_PATTERNS)[name])
