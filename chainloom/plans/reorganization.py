"""Repair a ledger after a chain reorganization.

The loaders never overwrite a stored height. This job does so when the source now reports a
different block at that height.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom import schemas
from chainloom.ledger import Ledger, compute_control_totals, get_snapshot_rules
from chainloom.operators import spends
from chainloom.operators.skew import attach, broadcast_staged_if_small
from chainloom.plans import ingest
from chainloom.plans.workspace import create_imported_ledger
from chainloom.rules import Rules
from chainloom.sources.chain import Chain
from chainloom.sources.dataset import Dataset
from chainloom.sources.feed import get_latest_valid_deliveries
from chainloom.store.scratch import Scratch
from chainloom.store.tables import LOCATION_COLUMNS, Table, Transaction

REPLACED_BLOCKS = Table(
    schemas.columns(height="long", old_hash="binary", new_hash="binary")
)


def replace_blocks(ledger: Ledger, chain: Chain) -> int:
    """Replace stored blocks whose height has a different hash in ``chain``; return the count.

    All tables are updated in one commit, and each replacement is logged in ``replaced_blocks``.
    """
    with ledger.transaction() as transaction, Scratch(ledger.spark) as scratch:
        stored = transaction.read("blocks").selectExpr(
            "id as height", "hash as old_hash"
        )
        incoming = chain.blocks().selectExpr("height", "hash as new_hash")
        changes = scratch.stage(
            stored.join(incoming, "height").where("old_hash != new_hash")
        )
        if changes.rows:
            heights = broadcast_staged_if_small(changes).select("height")
            _remove_heights(transaction, heights, scratch)
            index = chain.index.join(heights, "height", "left_semi")
            replacements = replace(chain, index=index, length=changes.rows)
            ingest.append_blocks(
                transaction, scratch.stage(replacements.blocks()).frame
            )
            transaction.create(replaced_blocks=REPLACED_BLOCKS)
            transaction.append(replaced_blocks=changes.frame)
    return changes.rows


def _remove_heights(
    transaction: Transaction, heights: DataFrame, scratch: Scratch
) -> None:
    """Delete blocks, cascading to rows derived from transactions that are in no remaining block."""
    snapshot = transaction.mark()
    block_ids = heights.toDF("block_id")
    block_txs = scratch.stage(
        snapshot.locate("trxs", block_ids).select("hash", *LOCATION_COLUMNS)
    )
    candidate_txids = broadcast_staged_if_small(block_txs.select("hash"))
    orphan_flags = (
        snapshot.read("trxs", among=candidate_txids)
        .join(block_ids.withColumn("removed", F.lit(True)), "block_id", "left")
        .groupBy(F.expr("hash as tx_hash"))
        .agg(F.expr("every(removed is not null) as lost"))
    )
    orphaned_txids = broadcast_staged_if_small(
        scratch.stage(orphan_flags.where("lost").select("tx_hash"))
    )
    delete_keys = {
        "blocks": heights.toDF("id"),
        "trxs": block_ids,
        "outputs": orphaned_txids,
        "inputs": orphaned_txids,
    }

    # Recompute spends for the outpoints affected by a deleted output or input row.
    deleted_outputs = snapshot.locate("outputs", orphaned_txids).selectExpr(
        *spends.OUTPOINT, *LOCATION_COLUMNS, "true as made"
    )
    deleted_inputs = spends.select_referenced_outpoints(
        snapshot.locate("inputs", orphaned_txids), *LOCATION_COLUMNS, "false as made"
    )
    deletions = scratch.stage(deleted_outputs.union(deleted_inputs))
    row_locations = {
        "trxs": block_txs.frame,
        "outputs": deletions.frame.where("made"),
        "inputs": deletions.frame.where("not made"),
    }
    affected_outpoints = broadcast_staged_if_small(deletions.select(*spends.OUTPOINT))
    input_keys = spends.with_input_join_keys(affected_outpoints)
    outputs = snapshot.read("outputs", among=affected_outpoints).join(
        orphaned_txids, "tx_hash", "left_anti"
    )
    inputs = snapshot.read("inputs", among=input_keys).join(
        orphaned_txids, "tx_hash", "left_anti"
    )
    if get_snapshot_rules(transaction) is Rules.BULK:
        transaction.delete(row_locations, **delete_keys, spent=affected_outpoints)
        existing_row_flags = {
            "output_is_new": F.lit(False),
            "input_is_new": F.lit(False),
        }
        transaction.append(
            spent=spends.pairs(outputs, inputs).withColumns(existing_row_flags)
        )
    else:
        transaction.delete(
            row_locations, **delete_keys, spent=input_keys, pending=input_keys
        )
        joined = spends.derive_spent_by_input(
            outputs, inputs, partial(attach, how="left")
        )
        ingest.record_spends(transaction, joined, scratch)
    if "totals" in transaction.tables:
        ingest.update_totals(transaction, snapshot)


def replace_reorganized_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace stored blocks superseded in the feed and return the ledger's control totals."""
    ledger = create_imported_ledger(spark, data_dir, Rules.FOLLOW)
    replace_blocks(
        ledger, get_latest_valid_deliveries(Dataset(spark, data_dir)["feed"])
    )
    return compute_control_totals(ledger.views())
