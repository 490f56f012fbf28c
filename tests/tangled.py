"""Generate a small random ledger with a high rate of edge cases.

All data is synthetic and the corruption is deliberate. Hashes come from a small pool, so txids
repeat with different content, outputs are double-spent and spends form cycles.
"""

import copy
import json
from decimal import Decimal
from random import Random

from chainloom.functions.hashes import NULL_HASH
from tests.builders import (
    NULL_INPUT,
    block,
    deliveries,
    digest,
    reply,
    summary_body,
    tx_body,
)

TXIDS = [digest(i) for i in range(90)] + [NULL_HASH]
# The last two sort differently by UTF-8 bytes and by UTF-16 code units.
EDGE_CASE_ADDRESSES = [
    "",
    " ",
    "hot ",
    "HOT",
    "a|b",
    "a\\b",
    "a\nb",
    "a\rb",
    "\\N",
    "é",
    "Ａ",
    "😀",
]
ADDRESSES = ["hot"] * 25 + EDGE_CASE_ADDRESSES + [f"addr{i}" for i in range(40)]
VALUES = [0, 1, 7, 100, 100, 100, 2500, 10**9, 10**15 + 1]
STORED_HEIGHTS = [-150, -1, 1, 2, 3, 7, 8, 20, 143, 144, 200, 1023, 1024, 1200]
LATER_HEIGHTS = [0, *range(4, 7), *range(9, 18), 199, 201, 1025, 1201, 1202, 1400, 2050]
LARGE_HEIGHTS = [199_999, 200_000, 349_999, 380_000, 389_999, 790_000]

DELIVERY_CORRUPTIONS = [
    lambda b: b.update(hash=None),
    lambda b: b.update(size=None),
    lambda b: b.update(txs=None),
    lambda b: b.update(txs=[]),
    lambda b: b.update(height=-3),
    lambda b: b["txs"].append(None),
    lambda b: b["txs"][0].update(size=0),
    lambda b: b["txs"][0].update(size=-1, txid=None),
    lambda b: b["txs"][0].update(vin=None),
    lambda b: b["txs"][0]["vin"].append(None),
    lambda b: b["txs"][0]["vin"].append({"prev_txid": None, "prev_index": 2**32}),
    lambda b: b["txs"][0]["vin"].append({"prev_txid": NULL_HASH, "prev_index": -1}),
    lambda b: b["txs"][0]["vout"].append({"value": 10**16, "addresses": []}),
    lambda b: b["txs"][0]["vout"].append({"value": -1, "addresses": None}),
    lambda b: b["txs"][0]["vout"].append({"value": 1, "addresses": [None]}),
]
REPLY_CORRUPTIONS = [
    lambda body: None,
    lambda body: "",
    lambda body: "busy, try later",
    lambda body: {"error": {"code": -1}},
    lambda body: json.dumps(body)[:-1],
    lambda body: json.dumps(body) + " and more",
    lambda body: json.dumps(body) + "]",
    lambda body: f"{json.dumps(body)},{json.dumps(body)}",
    lambda body: json.dumps([body]),
    lambda body: json.dumps(body).replace('"', "'"),
    lambda body: {**body, "size": 0},
    lambda body: {**body, "size": "9"},
    lambda body: {**body, "size": 9.0},
    lambda body: {**body, "hash": "ab" * 31, "txid": "ab" * 32 + "\n"},
    lambda body: {**body, "tx": [], "vin": None},
    lambda body: {**body, "tx": [None], "vin": [None]},
    lambda body: {**body, "tx": [int("1" * 64)], "vin": [1, {"prev_index": 0}]},
    lambda body: {**body, "tx": "", "vout": [{"value": 1, "addresses": [5]}]},
    lambda body: {**body, "tx": {}, "vout": [{"value": 1, "addresses": [None]}]},
    lambda body: {
        **body,
        "tx": ["zz" * 32],
        "vout": [{"value": 10**16, "addresses": []}],
    },
    lambda body: {**body, "hash": None, "vout": [{"value": 1}]},
]


def tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    return {
        **_stored(rng),
        "feed": _random_feed(rng),
        **_random_replies(rng),
        "lookups": _random_lookups(rng),
        "labels": [
            (
                _random_choice_or_null(rng, ADDRESSES),
                _random_choice_or_null(rng, ["x", "y", "Y"]),
            )
            for _ in range(60)
        ],
        "watchlist": [("addr1", "flagged"), ("keeper p1", "flagged"), ("hot", None)]
        + [
            (
                _random_choice_or_null(rng, EDGE_CASE_ADDRESSES),
                _random_choice_or_null(rng, ["flagged", "Flagged"]),
            )
            for _ in range(9)
        ],
    }


def _random_choice_or_null(rng: Random, choices: list):
    return None if rng.random() < 0.07 else rng.choice(choices)


def _add_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _stored(rng: Random) -> dict[str, list]:
    blocks = [(h, digest(f"block {h}"), rng.choice(TXIDS), 300) for h in STORED_HEIGHTS]
    values = [Decimal(value) for value in [*VALUES, -40]]
    trxs, outputs, inputs = [], [], []
    for txid in TXIDS[25:]:
        n_inputs, n_outputs = rng.choice([0, 1, 1, 2, 4]), rng.choice(
            [0, 1, 2, 2, 3, 9]
        )
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            height = _random_choice_or_null(rng, STORED_HEIGHTS * 3 + LARGE_HEIGHTS)
            size = rng.choice([1, 90, 250])
            flag = _random_choice_or_null(rng, [True, False])
            trxs.append(
                (
                    txid,
                    n_inputs,
                    n_outputs - (rng.random() < 0.1),
                    size,
                    flag,
                    None,
                    height,
                )
            )
        for index in range(n_inputs):
            inputs.append(
                (txid, index, rng.choice(TXIDS), rng.choice([0, 0, 0, 1, 1, 2, -1]))
            )
        for index in range(n_outputs):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3])):
                address = _random_choice_or_null(rng, ADDRESSES)
                outputs.append(
                    (
                        _random_choice_or_null(rng, values),
                        index,
                        address,
                        _random_choice_or_null(rng, [txid]),
                    )
                )

    # Peel chains: a long one with a competing successor, one below the minimum length, and a cycle.
    funding_txs = {f"p{n}": f"p{n - 1}" for n in range(12)} | {"rival": "p6"}
    funding_txs |= {f"s{n}": f"s{n - 1}" for n in range(3)}
    funding_txs |= {f"c{n}": f"c{(n + 1) % 5}" for n in range(5)}
    for name, funding_tx in funding_txs.items():
        trxs.append(
            (digest(name), 1, 2, 200, False, None, rng.choice(STORED_HEIGHTS[2:6]))
        )
        inputs.append((digest(name), 0, digest(funding_tx), 1))
        outputs.append((Decimal(rng.randrange(50)), 0, f"payee {name}", digest(name)))
        outputs.append(
            (Decimal(rng.randrange(900, 999)), 1, f"keeper {name}", digest(name))
        )

    # Mixing transactions with two tied denominations; the second has too few inputs.
    for name, n_inputs in (("mix", 4), ("underfunded", 2)):
        inputs += [
            (digest(name), index, digest(f"p{index}"), 0) for index in range(n_inputs)
        ]
        outputs += [
            (Decimal(10 + i % 2), i, f"addr{i % 6}", digest(name)) for i in range(7)
        ]
    rows_by_table = {"trxs": trxs, "outputs": outputs, "inputs": inputs}
    return {"blocks": blocks} | {
        name: _add_duplicates(rng, rows) for name, rows in rows_by_table.items()
    }


def _random_block(rng: Random) -> dict:
    def random_input() -> dict:
        outpoint = {
            "prev_txid": rng.choice(TXIDS),
            "prev_index": rng.choice([0, 0, 1, 2, 2**31]),
        }
        return dict(NULL_INPUT) if rng.random() < 0.15 else outpoint

    def random_output() -> dict:
        addresses = rng.choices(ADDRESSES, k=rng.choice([0, 1, 1, 1, 2, 3]))
        return {"value": rng.choice(VALUES), "addresses": addresses}

    txs = [
        {
            "txid": rng.choice(TXIDS),
            "size": rng.randrange(1, 400),
            "vin": [random_input() for _ in range(rng.randrange(4))],
            "vout": [random_output() for _ in range(rng.randrange(4))],
        }
        for _ in range(rng.randrange(1, 5))
    ]
    return block(
        rng.choice(LATER_HEIGHTS + STORED_HEIGHTS[2:]), *txs, name=rng.choice(["", "b"])
    )


def _random_feed(rng: Random) -> list[dict]:
    blocks = [_random_block(rng) for _ in range(55)]
    for corrupt in DELIVERY_CORRUPTIONS:
        blocks.append(copy.deepcopy(rng.choice(blocks[:55])))
        corrupt(blocks[-1])
    rows = deliveries(*_add_duplicates(rng, blocks))
    timestamps = [row["sent_at"] for row in rows[:20]]
    return [
        {**row, "sent_at": rng.choice(timestamps)}
        for row in rng.sample(rows, len(rows))
    ]


def _random_replies(rng: Random) -> dict[str, list]:
    block_bodies, tx_bodies = [], []
    for block_data in (_random_block(rng) for _ in range(50)):
        block_bodies.append(
            (
                {**summary_body(block_data), "extra": [{"size": None}]},
                block_data["height"],
            )
        )
        for tx in block_data["txs"]:
            if rng.random() > 0.06:
                tx_bodies.append(
                    (
                        {**tx_body(block_data, tx), "txid": tx["txid"].hex().upper()},
                        None,
                    )
                )

    def build_reply_rows(bodies: list) -> list[dict]:
        corruption_pairs = zip(
            REPLY_CORRUPTIONS, rng.sample(bodies, len(REPLY_CORRUPTIONS))
        )
        rows = [(corrupt(body), height) for corrupt, (body, height) in corruption_pairs]
        rows += _add_duplicates(rng, bodies)
        return rng.sample([reply(i, *row) for i, row in enumerate(rows)], len(rows))

    return {
        "block_replies": build_reply_rows(block_bodies),
        "tx_replies": build_reply_rows(tx_bodies),
    }


def _random_lookups(rng: Random) -> list[tuple]:
    txid_formats = ["{}", "  {} ", "\t{}", "{}\n", "{}0", "0x{}"]
    requests = []
    for request_id in range(0, 160, 2):
        txid = rng.choice([str.upper, str.lower])(rng.choice(TXIDS).hex())
        raw_txid = rng.choice(txid_formats[:2] * 5 + txid_formats).format(txid)
        requests.append(
            (request_id, raw_txid, rng.choice([None, -1, 0, 0, 1]), None, None)
        )
        height = rng.choice([None, -200, *STORED_HEIGHTS, 5, 10**6])
        requests.append(
            (
                request_id + 1,
                None,
                0,
                _random_choice_or_null(rng, [*ADDRESSES, "nobody"]),
                height,
            )
        )
    return requests
