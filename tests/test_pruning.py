"""Small batches, lookups and repairs skip ledger data that cannot match their keys."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from chainloom import schemas
from chainloom.ledger import Ledger
from chainloom.operators import lookups, spends
from chainloom.plans import ingest, spending, statistics
from chainloom.plans.workspace import create_empty_ledger
from tests.builders import digest, frame
from tests.comparing import final_plan, collect_sorted_rows, rows_scanned

FILES, PER_FILE = 20, 500


def make_range_df(spark, *columns: str) -> DataFrame:
    df = spark.range(FILES * PER_FILE, numPartitions=FILES)
    return df.selectExpr("id", "unhex(sha2(string(id), 256)) as hash").selectExpr(
        *columns
    )


def filled(spark, **layout_options) -> Ledger:
    ledger = create_empty_ledger(spark, **layout_options)
    tx_columns = (
        "1 as ins",
        "1 as outs",
        "1 as txsize",
        "false as coinbase",
        "null as txdata",
    )
    with ledger.transaction() as transaction:
        transaction.append(
            trxs=make_range_df(spark, "hash", *tx_columns, "id as block_id"),
            outputs=make_range_df(
                spark, "id value", "0 index", "hex(id % 7) address", "hash tx_hash"
            ),
            inputs=make_range_df(
                spark, "hash tx_hash", "0 index", "hash in_hash", "id % 2 in_index"
            ),
        )
        ingest.update_derived_tables(transaction, before=None)
    return ledger


@pytest.fixture(scope="module")
def ledger(spark) -> Ledger:
    return filled(spark)


def test_batched_lookups_skip_non_matching_row_groups(spark, ledger):
    requests = [(n, digest(n % 400).hex(), 0, None, None) for n in range(800)]
    result_df = lookups.lookup_outpoints(
        frame(spark, requests, schemas.LOOKUPS), ledger.read("outputs")
    )
    assert rows_scanned(result_df, "outputs") == PER_FILE
    assert {row.status for row in result_df.collect()} == {"found"}


def test_incremental_batch_scans_only_referenced_history(spark, ledger):
    new_outputs_df = frame(spark, [(1, 1, "new", digest(9999))], schemas.OUTPUTS)
    new_inputs_df = frame(
        spark, [(digest("new"), n, digest(n), 0) for n in range(200)], schemas.INPUTS
    )
    outputs = spends.Increment(ledger.read("outputs"), new_outputs_df, 1)
    inputs = spends.Increment(ledger.read("inputs"), new_inputs_df, 200)
    pairs_df = spends.join_incremental_pairs(outputs, inputs)
    matches_df = spends.get_affected_matches(outputs, inputs)
    assert [rows_scanned(pairs_df, name) for name in ("outputs", "inputs")] == [
        PER_FILE,
        PER_FILE,
    ]
    assert rows_scanned(matches_df, "outputs") == 2 * PER_FILE
    assert (pairs_df.count(), matches_df.count()) == (201, 201)


def test_sql_lookup_by_tx_hash_scans_one_row_group(spark, ledger):
    ledger.publish_views("pruned")
    result_df = spark.newSession().sql(
        f"SELECT * FROM pruned.trxs WHERE hash = X'{digest(7).hex()}'"
    )
    assert rows_scanned(result_df, "trxs") == PER_FILE
    assert [row.block_id for row in result_df.collect()] == [7]


def test_delete_rewrites_only_affected_files(spark):
    ledger = filled(spark)
    statistics.refresh_statistics(ledger, ["outputs"])
    files = set(Path(ledger.path, "outputs").rglob("*.parquet"))
    expected = [
        row
        for row in collect_sorted_rows(ledger.read("outputs"))
        if row[0] not in (3, 4, 9000)
    ]
    for row_ids in ([3], [4, 9000]):
        with ledger.transaction() as transaction:
            delete_keys = [(digest(row_id),) for row_id in row_ids]
            transaction.delete(outputs=frame(spark, delete_keys, "tx_hash binary"))
    original_load, rewritten_load = ledger.snapshot().tables["outputs"].loads
    assert (original_load.rows, rewritten_load.rows) == (
        (FILES - 2) * PER_FILE,
        2 * PER_FILE - 3,
    )
    assert all(file.exists() for file in files)
    assert rows_scanned(ledger.read("outputs"), "outputs") == len(expected)
    ledger.publish_views("repaired")
    assert (
        collect_sorted_rows(ledger.read("outputs"))
        == collect_sorted_rows(spark.table("repaired.outputs"))
        == expected
    )
    statistics.refresh_statistics(ledger, ["outputs"])
    stats = statistics.read_statistics(ledger).collect()
    assert {row.row_count for row in stats} == {len(expected)}


def test_balanced_buckets_are_joined_without_shuffle(spark, ledger, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    bucketed_ledger = filled(
        spark, partition=True, buckets=max(8, spark.sparkContext.defaultParallelism)
    )
    expected_shuffles = {
        spending.spent_by_spender: 0,
        spending.account_balances: 1,
        spending.address_totals: 1,
    }
    for job, expected in expected_shuffles.items():
        assert (
            final_plan(job(spark, bucketed_ledger.path)).count("Exchange") == expected
        )
        assert collect_sorted_rows(
            job(spark, bucketed_ledger.path)
        ) == collect_sorted_rows(job(spark, ledger.path))
