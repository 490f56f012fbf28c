"""Tests for bulk loads: expected ledger rows, idempotency, failures, partitioning and statistics."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chainloom import sqlfiles
from chainloom.functions.heights import height_to_band, band_start
from chainloom.ledger import Ledger
from chainloom.operators import accounts, skew
from chainloom.plans import (
    bulk,
    compaction,
    partitioning,
    projections,
    spending,
    statistics,
)
from chainloom.plans.loader import LoadError, load_chain
from chainloom.plans.reorganization import replace_blocks
from chainloom.plans.workspace import create_empty_ledger, create_imported_ledger
from chainloom.rules import Rules
from chainloom.schemas import FEED, LEDGER
from chainloom.sources.chain import Chain
from chainloom.sources.dataset import Dataset
from chainloom.sources.feed import get_first_valid_deliveries
from chainloom.store.scratch import materialize
from chainloom.store.tables import ConstraintError, TableStore, Transaction
from tests.builders import (
    block,
    deliveries,
    digest,
    frame,
    write_landing_file,
    read_table,
    three_blocks,
    tx,
)
from tests.comparing import (
    collect_ledger_contents,
    collect_sorted_rows,
    run_sql,
    shuffled_columns,
)


def build_chain(spark, *blocks: dict) -> Chain:
    return get_first_valid_deliveries(frame(spark, deliveries(*blocks), FEED))


def load_ledger(spark, *blocks: dict, rules: Rules = Rules.BULK) -> Ledger:
    ledger = create_empty_ledger(spark, rules)
    load_chain(ledger, build_chain(spark, *blocks))
    return ledger


def spent_rows(*rows: tuple) -> list[tuple]:
    return sorted((digest(name), *rest) for name, *rest in rows)


def test_bulk_rules_debit_every_address_of_an_output(spark):
    ledger = load_ledger(spark, *three_blocks())
    tables = collect_ledger_contents(ledger)
    assert [len(tables[name]) for name in LEDGER] == [3, 6, 8, 3, 4]
    assert tables["spent"] == spent_rows(
        ("t0", 0, "A", 50), ("t2", 0, "C", 30), ("t2", 0, "D", 30), ("t4", 0, "F", 30)
    )
    assert tables["accounts"] == [("A", 20), ("C", 0), ("D", 0), ("F", 0)]
    all_balances_df = spending.account_balances(
        spark, ledger.path, include_unspent=True
    )
    assert collect_sorted_rows(all_balances_df) == sorted(
        tables["accounts"] + [("B", 80), ("E", 50)]
    )


def test_follow_rules_debit_one_address_per_input(spark):
    tables = collect_ledger_contents(
        load_ledger(spark, *three_blocks(), rules=Rules.FOLLOW)
    )
    assert Counter(row[3] for row in tables["inputs"]) == {-1: 3, 0: 3}
    assert tables["spent"] == spent_rows(
        ("t2", 0, "A", 50), ("t4", 0, "C", 30), ("t5", 0, "F", 30)
    )
    assert tables["accounts"] == [("A", 20), ("C", 0), ("F", 0)]


@pytest.mark.parametrize("rules", Rules)
@pytest.mark.parametrize("partition", [False, True])
def test_incremental_load_matches_full_load(spark, tangled_dir, rules, partition):
    chain = get_first_valid_deliveries(Dataset(spark, tangled_dir)["feed"])
    full_ledger = create_empty_ledger(spark, rules)
    incremental_ledger = create_empty_ledger(spark, rules, partition)
    load_chain(full_ledger, chain)
    bulk.enable_totals(incremental_ledger)
    load_chain(incremental_ledger, chain.between(start=150), chunks_per_commit=3)
    load_chain(incremental_ledger, chain)
    assert collect_ledger_contents(incremental_ledger) == collect_ledger_contents(
        full_ledger
    )

    views = full_ledger.views()
    totals_df = accounts.totals(views["outputs"], views["spent"]).drop("spends")
    assert collect_sorted_rows(
        incremental_ledger.read("totals").select(*totals_df.columns)
    ) == collect_sorted_rows(totals_df)


def test_rerun_creates_no_new_commit(spark, tangled_dir, tmp_path):
    source = Dataset(spark, tangled_dir).path("feed")
    ledger = bulk.load_feed(spark, source, str(tmp_path))
    version = ledger.snapshot().version
    bulk.load_feed(spark, source, str(tmp_path))
    bulk.resume_feed(spark, source, str(tmp_path))
    assert ledger.snapshot().version == version

    violations = run_sql(
        sqlfiles.load_statement("feed_faults"), tangled_dir
    ).to_pylist()
    quarantined_df = ledger.read("quarantine").selectExpr(
        "arrival_id", "explode(rules)"
    )
    assert collect_sorted_rows(quarantined_df) == sorted(
        tuple(violation.values()) for violation in violations
    )


def test_load_keeps_existing_rows_unless_wipe_is_set(spark, tmp_path):
    source = write_landing_file(tmp_path / "feed", deliveries(*three_blocks()), FEED)
    target = tmp_path / "ledger"

    def load_and_get_heights(**options) -> list[int]:
        bulk.load_feed(spark, source, str(target), **options)
        return [
            row.id for row in spark.sql("SELECT id FROM blocks ORDER BY id").collect()
        ]

    assert load_and_get_heights(end=1, wipe=True) == [0]
    assert load_and_get_heights(start=2) == [0, 2]
    assert load_and_get_heights(start=1, end=2, wipe=True, partition=True) == [1]


def test_failed_chunk_is_skipped_and_backfilled_on_restart(spark):
    blocks = [
        {**block_data, "height": 200 * block_data["height"]}
        for block_data in three_blocks()
    ]
    chain = build_chain(spark, *blocks)
    # Simulate a task failure when computing the middle chunk's `blocks` row.
    failing_size_col = F.expr("if(height = 200, raise_error('lost disk'), size)")
    failing_chain = replace(
        chain, records=materialize(chain.records).withColumn("size", failing_size_col)
    )
    ledger = create_empty_ledger(spark)
    with pytest.raises(LoadError, match=r"\[200\]"):
        load_chain(ledger, failing_chain)
    assert collect_ledger_contents(ledger) == collect_ledger_contents(
        load_ledger(spark, blocks[0], blocks[2])
    )
    assert compaction.find_unreferenced_folders(ledger) == []

    snapshot_before_restart = ledger.snapshot()
    load_chain(ledger, chain)
    assert collect_ledger_contents(ledger) == collect_ledger_contents(
        load_ledger(spark, *blocks)
    )
    assert [
        load.rows
        for load in ledger.snapshot().loads_since(snapshot_before_restart, "blocks")
    ] == [1]


def test_duplicate_height_aborts_load(spark):
    duplicated_df = frame(spark, deliveries(*three_blocks()) * 2, FEED)
    ledger = create_empty_ledger(spark)
    with pytest.raises(ConstraintError, match="6 blocks for 3 heights"):
        load_chain(ledger, get_first_valid_deliveries(duplicated_df))
    assert ledger.read("trxs").isEmpty()


def test_validation_accepts_valid_deliveries_unchanged(spark, tmp_path):
    first, second, third = three_blocks()
    rows = deliveries({**first, "txs": []}, first, first, second, third)
    store = TableStore(spark, str(tmp_path))
    bulk.validate_feed(frame(spark, rows, FEED), frame(spark, [(2,)], "id long"), store)
    assert collect_sorted_rows(store.read("accepted")) == collect_sorted_rows(
        frame(spark, [rows[1], rows[3]], FEED)
    )
    assert collect_sorted_rows(
        store.read("quarantine").select("arrival_id", "rules")
    ) == [
        (1, ["no_transactions"]),
        (3, ["repeated_height"]),
        (5, ["repeated_height"]),
    ]


@pytest.mark.parametrize("rules", Rules)
def test_ledger_after_reorg_matches_fresh_load(spark, rules):
    first_block, old_block, last_block = three_blocks()
    new_block = block(
        1, tx("u1", [], [(50, "G")]), tx("u2", [("t0", 0)], [(50, "H")]), name="rival"
    )
    ledger = load_ledger(spark, first_block, old_block, last_block, rules=rules)
    bulk.enable_totals(ledger)
    source = build_chain(
        spark, new_block, last_block, block(3, tx("u3", [], [(50, "G")]))
    )
    assert [replace_blocks(ledger, source), replace_blocks(ledger, source)] == [1, 0]

    expected = load_ledger(spark, first_block, new_block, last_block, rules=rules)
    assert collect_ledger_contents(ledger) == collect_ledger_contents(expected)
    assert collect_sorted_rows(ledger.read("replaced_blocks")) == [
        (1, old_block["hash"], new_block["hash"])
    ]
    assert ledger.read("totals").where("address in ('C', 'D')").isEmpty()

    # Mining the old block's transaction again resolves the pending input that references it.
    for target_ledger in (ledger, expected):
        load_chain(target_ledger, build_chain(spark, block(4, *old_block["txs"])))
    assert collect_ledger_contents(ledger) == collect_ledger_contents(expected)


def test_height_range_scan_prunes_partitions(spark):
    heights = [0, 199_999, 200_000, 379_999, 380_000, 389_999, 790_000, 5_000_001]
    bands_df = frame(spark, [(h,) for h in heights], "h long").select(
        "h", height_to_band("h")
    )
    assert collect_sorted_rows(bands_df) == [
        (height, band_start(height)) for height in heights
    ]

    ledger = create_empty_ledger(spark, partition=True)
    load_chain(
        ledger, build_chain(spark, *[block(h, tx(str(h), [], [])) for h in heights])
    )
    range_df = ledger.trxs_between(379_999, 790_000).select("block_id")
    assert sorted(row.block_id for row in range_df.collect()) == [
        379_999,
        380_000,
        389_999,
    ]
    scan = range_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 2


@pytest.mark.parametrize("buckets", [8, 3])
def test_hash_maps_to_same_bucket_in_all_three_tables(spark, data_dir, buckets):
    rows = collect_sorted_rows(
        partitioning.write_hash_bucketed(spark, data_dir, buckets)
    )
    spent = run_sql(sqlfiles.load_statement("stored_pairs"), data_dir).to_pylist()
    hash_counts = [
        Counter(row[column].hex().upper() for row in table if row[column])
        for table, column in [
            (read_table(data_dir, "outputs"), "tx_hash"),
            (read_table(data_dir, "inputs"), "in_hash"),
            (spent, "tx_hash"),
        ]
    ]
    hashes = sorted(hash_counts[0] | hash_counts[1])
    expected = [
        (tx_hash, *(counts[tx_hash] for counts in hash_counts)) for tx_hash in hashes
    ]
    assert [
        (tx_hash, *actual_counts) for tx_hash, _, *actual_counts in rows
    ] == expected
    assert {row[1] for row in rows} == set(range(buckets))


def test_build_spent_is_idempotent_and_quarantines_incomplete_rows(spark, tangled_dir):
    ledger = create_imported_ledger(spark, tangled_dir, with_spent=False)
    first_run_rows = collect_sorted_rows(spending.build_spent(ledger))
    assert collect_sorted_rows(spending.build_spent(ledger)) == first_run_rows
    assert {row.row_count for row in statistics.read_statistics(ledger).collect()} == {
        len(first_run_rows)
    }

    spent_outpoints = {
        (row["in_hash"], row["in_index"]) for row in read_table(tangled_dir, "inputs")
    }
    incomplete_rows = [
        tuple(row.values())
        for row in read_table(tangled_dir, "outputs")
        if None in row.values() and (row["tx_hash"], row["index"]) in spent_outpoints
    ]
    assert incomplete_rows and Counter(
        collect_sorted_rows(ledger.read("incomplete_spends"))
    ) == Counter(incomplete_rows)


def test_statistics_report_exact_counts_and_approximate_cardinality(spark, data_dir):
    tables = {
        name: read_table(data_dir, name) for name in ("trxs", "outputs", "inputs")
    }
    tables["spent"] = run_sql(
        sqlfiles.load_statement("stored_pairs"), data_dir
    ).to_pylist()
    column_stats = statistics.table_statistics(spark, data_dir).collect()
    assert len(column_stats) == 19
    for stats in column_stats:
        values = [row[stats.column_name] for row in tables[stats.table_name]]
        assert (stats.row_count, stats.null_count) == (len(values), values.count(None))
        assert stats.distinct_estimate == pytest.approx(
            len(set(values) - {None}), rel=0.06
        )


def build_chunked_chain(spark, num_chunks: int) -> Chain:
    chain = build_chain(
        spark, *[block(200 * n, tx(str(n), [], [(1, "A")])) for n in range(num_chunks)]
    )
    return replace(chain, records=materialize(chain.records))


def test_valid_chunks_are_committed_when_most_chunks_fail(spark):
    chain = build_chunked_chain(spark, 8)
    ledger = create_empty_ledger(spark)
    # Simulate corruption by nulling the hash in five of the eight blocks.
    corrupt_hash_col = F.expr("if(height in (200, 800, 1400), hash, null)")
    with pytest.raises(LoadError) as exc_info:
        load_chain(
            ledger,
            replace(chain, records=chain.records.withColumn("hash", corrupt_hash_col)),
        )
    assert list(exc_info.value.failures) == [0, 2, 3, 5, 6]
    assert collect_sorted_rows(ledger.read("blocks").select("id")) == [
        (200,),
        (800,),
        (1400,),
    ]


def test_cluster_failure_aborts_load_without_retrying_chunks(spark, monkeypatch):
    attempts = []

    def raise_connection_error(*args, **tables) -> None:
        attempts.append(tables)
        raise ConnectionError("an outage made up for the test")

    chain = build_chunked_chain(spark, 8)
    ledger = create_empty_ledger(spark)
    monkeypatch.setattr(Transaction, "append", raise_connection_error)
    with pytest.raises(LoadError):
        load_chain(ledger, chain, chunks_per_commit=4)
    assert len(attempts) == 1


def test_chain_over_broadcast_limit_loads_without_shuffling_txs(
    spark, monkeypatch, settings
):
    chain = build_chunked_chain(spark, 4)
    shuffled_per_batch = []
    original_blocks = Chain.blocks

    def blocks_spy(batch: Chain):
        shuffled_per_batch.append(shuffled_columns(original_blocks(batch)))
        return original_blocks(batch)

    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 3)
    monkeypatch.setattr(Chain, "blocks", blocks_spy)
    load_chain(create_empty_ledger(spark), chain, chunks_per_commit=2)
    assert len(shuffled_per_batch) == 2 and "txs" not in set().union(
        *shuffled_per_batch
    )


def test_adjacent_range_scans_cover_all_blocks(spark, medium_dir):
    all_blocks = collect_sorted_rows(projections.project_blocks(spark, medium_dir))
    split_height = all_blocks[len(all_blocks) // 2][0]
    lower_blocks = collect_sorted_rows(
        projections.scan_block_range(spark, medium_dir, end=split_height)
    )
    assert (
        lower_blocks
        + collect_sorted_rows(
            projections.scan_block_range(spark, medium_dir, start=split_height)
        )
        == all_blocks
    )
    assert len(lower_blocks) == len(all_blocks) // 2


def test_account_balances_use_ledger_rules(spark):
    ledger = load_ledger(spark, *three_blocks(), rules=Rules.FOLLOW)
    spending.account_balances(spark, ledger.path)
    assert collect_sorted_rows(spark.table("accounts")) == [
        ("A", 20),
        ("C", 0),
        ("F", 0),
    ]


def test_wipe_clears_catalog_and_expire_deletes_only_current_run_data(spark):
    def list_catalog_tables() -> set[str]:
        return {
            row.tableName
            for row in spark.sql("SHOW TABLES LIKE 'chainloom_*'").collect()
        }

    existing_tables = list_catalog_tables()
    ledger = create_empty_ledger(spark, partition=True)
    ledger.publish_views("wiped")
    load_chain(ledger, build_chain(spark, *three_blocks()))
    other_run_dir = write_landing_file(
        Path(ledger.path, "blocks", "load=of-another-run"), [], LEDGER["blocks"]
    )
    ledger.wipe()
    assert list_catalog_tables() == existing_tables and not spark.catalog.tableExists(
        "wiped.accounts"
    )
    assert ledger.expire() == 5
    assert compaction.find_unreferenced_folders(ledger) == [other_run_dir]
    ledger.create()
    assert spark.table("wiped.accounts").isEmpty()
