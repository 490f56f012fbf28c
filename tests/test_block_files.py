"""Tests for block file decoding, using published test vectors and synthetic blocks."""

from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F

from chainloom.functions.hashes import NULL_HASH
from chainloom.functions.scripts import extract_script_addresses, script_kind
from chainloom.operators.forest import find_roots
from chainloom.operators.skew import BROADCAST_BYTES_SETTING
from chainloom.plans import raw_files
from chainloom.sources.block_files import DecodedFiles, decode, read_records
from chainloom.store.scratch import stage
from tests.builders import digest, frame, write_dataset
from tests.comparing import executed_nodes, final_plan, collect_sorted_rows
from tests.raw_blocks import (
    NULL_OUTPOINT,
    RawBlock,
    RawTx,
    serialize_block_file,
    build_branch,
    record,
)

# Published genesis block data: raw bytes, block hash, coinbase txid and recipient public key.
GENESIS_KEY = (
    "04678afdb0fe5548271967f1a67130b7105cd6a828e03909a67962e0ea1f61deb6"
    "49f6bc3f4cef38c4f35504e51ec112de5c384df7ba0b8d578a4c702b6bf11d5f"
)
GENESIS = bytes.fromhex(
    "010000000000000000000000000000000000000000000000000000000000000000000000"
    "3ba3edfd7a7b12b27ac72c3e67768f617fc81bc3888a51323a9fb8aa4b1e5e4a29ab5f49ffff001d1dac2b7c"
    "0101000000010000000000000000000000000000000000000000000000000000000000000000ffffffff"
    "4d04ffff001d0104455468652054696d65732030332f4a616e2f32303039204368616e63656c6c6f72"
    "206f6e206272696e6b206f66207365636f6e64206261696c6f757420666f722062616e6b73ffffffff"
    f"0100f2052a010000004341{GENESIS_KEY}ac00000000"
)
GENESIS_HASH = "000000000019D6689C085AE165831E934FF763AE46A2A6C172B3F1B60A8CE26F"
GENESIS_TXID = "4A5E1E4BAAB89F3A32518A88C31BC87F618F76673E2CC77AB2127B7AFDEDA33B"
GENESIS_ADDRESS = "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa"

# The curve's generator point as a compressed public key, from the BIP 173 and BIP 350 test vectors.
PUBKEY_X = "79be667ef9dcbbac55a06295ce870b07029bfcdb2dce28d959f2815b16f81798"
PUBKEY_HASH = "751e76e8199196d454941c45d1b3a323f1433bd6"
PUBKEY_ADDRESS = "1BgGZ9tcN4rm9KBzDn7KprQz87SZ26SAMH"
SHORT = f"2102{PUBKEY_X}"
LONG = f"41{GENESIS_KEY}"

SCRIPTS = {
    f"76a914{PUBKEY_HASH}88ac": ("p2pkh", [PUBKEY_ADDRESS]),
    f"76a914{'00' * 20}88ac": ("p2pkh", ["1111111111111111111114oLvT2"]),
    "a914b472a266d0bd89c13706a4132ccfb16f7c3b9fcb87": (
        "p2sh",
        ["3J98t1WpEZ73CNmQviecrnyiWrnqRhWNLy"],
    ),
    f"{SHORT}ac": ("p2pk", [PUBKEY_ADDRESS]),
    f"{LONG}ac": ("p2pk", [GENESIS_ADDRESS]),
    f"52{SHORT}{LONG}{SHORT}53ae": (
        "multisig",
        [PUBKEY_ADDRESS, GENESIS_ADDRESS, PUBKEY_ADDRESS],
    ),
    f"60{SHORT * 16}60ae": ("multisig", [PUBKEY_ADDRESS] * 16),
    f"0014{PUBKEY_HASH}": (
        "witness_v0",
        ["bc1qw508d6qejxtdg4y5r3zarvary0c5xw7kv8f3t4"],
    ),
    "00201863143c14c5166804bd19203356da136c985678cd4d27a1b8c6329604903262": (
        "witness_v0",
        ["bc1qrp33g0q5c5txsp9arysrx4k6zdkfs4nce4xj0gdcccefvpysxf3qccfmv3"],
    ),
    f"5120{PUBKEY_X}": (
        "witness_later",
        ["bc1p0xlxvlhemja6c4dqv22uapctqupfhlxm9h8z3k2e72q4k9hcz7vqzk5jj0"],
    ),
    f"5128{PUBKEY_HASH * 2}": (
        "witness_later",
        ["bc1pw508d6qejxtdg4y5r3zarvary0c5xw7kw508d6qejxtdg4y5r3zarvary0c5xw7kt5nd6y"],
    ),
    "6002751e": ("witness_later", ["bc1sw50qgdz25j"]),
}
NONSTANDARD_SCRIPTS = [
    "",
    "6a04f9beb4d9",
    f"76a914{PUBKEY_HASH}88ac00",
    f"0013{PUBKEY_HASH[2:]}",
    f"5121{PUBKEY_X}",
    "510175",
    f"5129{PUBKEY_HASH * 2}00",
    f"52{SHORT}51ae",
    f"51{SHORT}52ae",
    f"50{SHORT}51ae",
    f"51{SHORT * 17}61ae",
    f"20{PUBKEY_X}ac",
]
TO_POINT = bytes.fromhex(f"{SHORT}ac")
TO_BOTH = bytes.fromhex(f"51{SHORT}{LONG}52ae")


def format_hash(hash_bytes: bytes) -> str:
    return hash_bytes.hex().upper()


def write_shuffled_block_files(output_dir, blocks: list[RawBlock]) -> str:
    """Write a dataset with the blocks in random order across five files, duplicating some."""
    rng = Random(3)
    blocks_to_write = blocks + rng.sample(blocks, len(blocks) // 10)
    rng.shuffle(blocks_to_write)
    return write_dataset(
        output_dir,
        block_files=[
            (n, serialize_block_file(*blocks_to_write[n::5])) for n in range(5)
        ],
    )


def test_genesis_block_matches_published_values(spark, tmp_path):
    data_dir = write_dataset(tmp_path, block_files=[(0, record(GENESIS))])
    assert collect_sorted_rows(raw_files.decode_block_files(spark, data_dir)) == [
        (0, 0, GENESIS_HASH, "0" * 64, 1231006505, 285, 1, 1, 1, 5_000_000_000)
    ]
    digest_order_txid = format_hash(bytes.fromhex(GENESIS_TXID)[::-1])
    assert collect_sorted_rows(raw_files.content_ids_and_sizes(spark, data_dir)) == [
        (GENESIS_HASH, 0, digest_order_txid, GENESIS_TXID, 204, 204)
    ]
    assert collect_sorted_rows(raw_files.extract_addresses(spark, data_dir)) == [
        (GENESIS_HASH, 0, 0, 0, "p2pk", GENESIS_ADDRESS, 5_000_000_000)
    ]


def test_script_addresses_match_published_values(spark):
    expected = SCRIPTS | dict.fromkeys(NONSTANDARD_SCRIPTS, ("none", []))
    scripts_df = frame(
        spark,
        [(bytes.fromhex(script_hex),) for script_hex in expected],
        "script binary",
    )
    result_df = scripts_df.withColumn("kind", script_kind("script")).withColumn(
        "addresses", extract_script_addresses("script", "kind")
    )
    assert {
        row.script.hex(): (row.kind, row.addresses) for row in result_df.collect()
    } == expected


def test_output_yields_one_row_per_address_or_a_null_address_row(spark, tmp_path):
    block = RawBlock(NULL_HASH, [RawTx([NULL_OUTPOINT], [(3, b"\x6a"), (4, TO_BOTH)])])
    data_dir = write_dataset(tmp_path, block_files=[(0, serialize_block_file(block))])
    assert [
        row[2:]
        for row in collect_sorted_rows(raw_files.extract_addresses(spark, data_dir))
    ] == [
        (0, 0, "none", None, 3),
        (1, 0, "multisig", PUBKEY_ADDRESS, 4),
        (1, 1, "multisig", GENESIS_ADDRESS, 4),
    ]


def test_witness_data_is_included_in_size_but_not_txid(spark, tmp_path):
    txs = [
        RawTx(
            [NULL_OUTPOINT, (digest(1), 7)], [(1, b"")], witness=[bytes(70_000), b""]
        ),
        RawTx([NULL_OUTPOINT], [(1, b"")] * 300, witness=[]),
        RawTx([], [(1, b""), (2, b"")]),
    ]
    first_block = RawBlock(NULL_HASH, txs)
    same_header_block = RawBlock(NULL_HASH, txs[:1])
    data_dir = write_dataset(
        tmp_path,
        block_files=[
            (5, serialize_block_file(same_header_block)),
            (4, serialize_block_file(first_block)),
        ],
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(raw_files.content_ids_and_sizes(spark, data_dir))
    ] == [
        (
            format_hash(tx.txid),
            len(tx.serialized()),
            len(tx.serialized(with_witness=False)),
        )
        for tx in txs
    ]


def test_corrupt_records_are_reported_and_skipped(spark, tmp_path):
    # The corrupt records are synthetic.
    (valid_block,) = build_branch(NULL_HASH, 1, "a", script=record(GENESIS))
    payload = valid_block.serialized()
    valid_record = serialize_block_file(valid_block)
    contents = [
        b"",
        valid_record + bytes(50),
        valid_record + valid_record[:-1],
        record(payload + b"\x00") + valid_record,
        record(payload[:-1]),
        record(valid_block.header + b"\x00"),
        record(valid_block.header + b"\xff" * 9),
        record(b"") + valid_record[:6],
        b"\x00" + valid_record,
    ]
    data_dir = write_dataset(tmp_path, block_files=list(enumerate(contents)))
    files = DecodedFiles(decode(read_records(spark, f"{data_dir}/block_files.parquet")))
    assert collect_sorted_rows(files.faults()) == [
        (2, len(valid_record), "torn"),
        *[(file_no, 0, "damaged") for file_no in range(3, 8)],
        (7, 8, "torn"),
        (8, 0, "torn"),
    ]
    assert [
        row[:3] + row[4:5]
        for row in collect_sorted_rows(raw_files.decode_block_files(spark, data_dir))
    ] == [
        (file_no, offset, format_hash(valid_block.hash), valid_block.time)
        for file_no, offset in [(1, 0), (2, 0), (3, len(valid_record) + 1)]
    ]


def test_assigns_heights_to_longest_chain_and_classifies_other_blocks(spark, tmp_path):
    trunk = build_branch(NULL_HASH, 600, "trunk")
    tied_branches = [
        build_branch(trunk[-1].hash, 40, name) for name in ("left", "right")
    ]
    main_branch, stale_branch = sorted(
        tied_branches, key=lambda branch: branch[-1].hash
    )
    fork = build_branch(trunk[9].hash, 3, "fork")
    fork[0].txs.append(trunk[20].txs[0])
    nested_fork = build_branch(fork[0].hash, 1, "twig")
    unlinked = build_branch(digest("absent"), 700, "orphan") + build_branch(
        NULL_HASH, 2, "other start"
    )
    data_dir = write_shuffled_block_files(
        tmp_path, trunk + main_branch + stale_branch + fork + nested_fork + unlinked
    )

    assert collect_sorted_rows(raw_files.assign_heights(spark, data_dir)) == [
        (height, format_hash(block.hash), format_hash(block.prev_hash))
        for height, block in enumerate(trunk + main_branch)
    ]
    expected = [
        (block, "stale", 599, depth) for depth, block in enumerate(stale_branch, 1)
    ]
    expected += [
        (block, "stale", 9, depth)
        for depth, block in [*enumerate(fork, 1), (2, nested_fork[0])]
    ]
    expected += [(block, "unlinked", None, None) for block in unlinked]
    assert collect_sorted_rows(raw_files.stale_branches(spark, data_dir)) == sorted(
        (format_hash(block.hash), *branch_info, len(block.txs), 1)
        for block, *branch_info in expected
    )


def test_main_chain_is_empty_without_genesis_block(spark, tmp_path):
    data_dir = write_shuffled_block_files(
        tmp_path, build_branch(digest("absent"), 5, "orphan")
    )
    assert raw_files.assign_heights(spark, data_dir).isEmpty()


@pytest.mark.parametrize("key", [b"", bytes(range(1, 9))])
def test_loads_node_blocks_directory_incrementally(spark, tmp_path, key):
    main_chain = build_branch(NULL_HASH, 3, "main", TO_POINT)
    split_tx = RawTx(
        [(main_chain[0].txs[0].txid, 0)], [(1, b""), (30, TO_BOTH)], witness=[b"x"]
    )
    main_chain[1].txs.append(split_tx)
    main_chain[2].txs.append(RawTx([(split_tx.txid, 1)], [(7, TO_POINT)]))
    (stale_block,) = build_branch(main_chain[0].hash, 1, "stale", TO_POINT)
    blocks_dir = tmp_path / "blocks"
    blocks_dir.mkdir()
    for name, content in {
        "blk00000.dat": serialize_block_file(main_chain[2], stale_block) + b"torn",
        "blk00012.dat": serialize_block_file(main_chain[1], main_chain[0]),
        "rev00000.dat": record(b"not a block"),
    }.items():
        obfuscated = bytes(a ^ b for a, b in zip(content, cycle(key or b"\x00")))
        (blocks_dir / name).write_bytes(obfuscated + bytes(16))
    if key:
        (blocks_dir / "xor.dat").write_bytes(key)

    source = str(blocks_dir)
    target = str(tmp_path / "ledger")
    ledger = raw_files.load_block_files(
        spark, source, target, start=1, end=2, partition=bool(key)
    )
    assert collect_sorted_rows(ledger.read("blocks").select("id", "hash")) == [
        (1, main_chain[1].hash)
    ]

    raw_files.load_block_files(spark, source, target)
    assert collect_sorted_rows(spark.table("accounts")) == [
        (GENESIS_ADDRESS, 0),
        (PUBKEY_ADDRESS, 107),
    ]
    assert collect_sorted_rows(ledger.read("side_branches")) == [
        (stale_block.hash, "stale", 0, 1)
    ]
    assert collect_sorted_rows(ledger.read("damaged_records")) == [
        (0, len(serialize_block_file(main_chain[2], stale_block)), "torn")
    ]


def test_loaded_accounts_match_balances_computed_from_decoded_blocks(spark, medium_dir):
    records_df = read_records(spark, f"{medium_dir}/block_files.parquet")
    decoded_df = decode(records_df).where("fault is null")
    blocks_by_hash = {
        row.hash: row for row in sorted(decoded_df.collect(), reverse=True)
    }

    def trace_to_genesis(block_hash: bytes) -> list:
        chain = []
        while block_hash in blocks_by_hash:
            chain.append(blocks_by_hash[block_hash])
            block_hash = chain[-1].prev_hash
        return chain if block_hash == NULL_HASH else []

    main_chain = max(map(trace_to_genesis, sorted(blocks_by_hash)), key=len)
    txids = {
        (format_hash(block.hash), pos): tx.txid
        for block in main_chain
        for pos, tx in enumerate(block.txs)
    }
    spent_outpoints = [
        tuple(tx_input)
        for block in main_chain
        for tx in block.txs
        for tx_input in tx.vin
    ]
    balances, spenders = {}, set()
    for row in raw_files.extract_addresses(spark, medium_dir).collect():
        if row.address and (row.block_hash, row.tx_pos) in txids:
            spend_count = spent_outpoints.count(
                (txids[row.block_hash, row.tx_pos], row.out_index)
            )
            balances[row.address] = balances.get(row.address, 0) + row.value * (
                1 - spend_count
            )
            spenders |= {row.address} if spend_count else set()

    accounts = collect_sorted_rows(raw_files.bulk_load_block_files(spark, medium_dir))
    assert accounts and accounts == sorted(
        (address, balances[address]) for address in spenders
    )


def test_decode_avoids_shuffle_and_header_only_decode_matches_full(spark, small_dir):
    source = f"{small_dir}/block_files.parquet"
    blocks_df, headers_df = (
        decode(read_records(spark, source, headers_only))
        for headers_only in (False, True)
    )
    assert "Exchange" not in final_plan(blocks_df)
    assert collect_sorted_rows(headers_df) == collect_sorted_rows(blocks_df.drop("txs"))


def test_find_roots_shares_broadcast_limit_across_iterations(
    spark, settings, monkeypatch
):
    settings({BROADCAST_BYTES_SETTING: "20000"})
    original_broadcast = F.broadcast
    broadcast_row_counts = []
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_row_counts.append(df.count()) or original_broadcast(df),
    )
    chain = [(height + 1, height) for height in range(300)]
    roots_df = find_roots(stage(frame(spark, chain, "node int, parent int")))
    assert collect_sorted_rows(roots_df) == [
        (node, parent, 0, node) for node, parent in chain
    ]
    assert broadcast_row_counts == [300]


def test_main_chain_load_does_not_broadcast_hashes(
    spark, settings, tmp_path, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    original_load_chain = raw_files.load_chain
    broadcast_types = []

    def load_chain_spy(ledger, chain):
        for exchange in executed_nodes(chain.blocks(), "BroadcastExchange"):
            broadcast_types.extend(
                field.dataType().typeName() for field in exchange.schema().fields()
            )
        original_load_chain(ledger, chain)

    monkeypatch.setattr(raw_files, "load_chain", load_chain_spy)
    main_chain = build_branch(NULL_HASH, 3, "main")
    files = [
        (0, serialize_block_file(*main_chain)),
        (1, serialize_block_file(*build_branch(NULL_HASH, 1, "stale"), main_chain[1])),
    ]
    source = f"{write_dataset(tmp_path, block_files=files)}/block_files.parquet"
    ledger = raw_files.load_block_files(spark, source, str(tmp_path / "ledger"))
    stored_blocks = ledger.read("blocks").orderBy("id").collect()
    assert [(row.id, row.hash) for row in stored_blocks] == [
        (height, block.hash) for height, block in enumerate(main_chain)
    ]
    assert broadcast_types and "binary" not in broadcast_types
