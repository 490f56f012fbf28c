"""Incrementally update a ledger from a node's landed replies, in micro-batches of blocks."""

import logging
from contextlib import nullcontext
from dataclasses import dataclass
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.ledger import Ledger, get_snapshot_rules
from chainloom.operators import assembly, flatten, gaps
from chainloom.operators.display import format_for_display
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import attach, broadcast_staged_if_small
from chainloom.operators.spends import NAMED_OUTPOINT
from chainloom.plans import inbox, ingest
from chainloom.plans.backlog import BacklogOutputs
from chainloom.plans.compaction import merge_small_loads
from chainloom.plans.workspace import create_imported_ledger, create_store
from chainloom.rules import Rules
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import Scratch
from chainloom.store.tables import Snapshot, Transaction

log = logging.getLogger(__name__)

BLOCKS_PER_CYCLE = 10
POLL_INTERVAL_SECONDS = 15
BLOCKS_PER_CATCH_UP_CYCLE = 250
# Cap batch size doubling to limit the work lost on failure.
MAX_BLOCKS_PER_CYCLE = 128_000


@dataclass(frozen=True)
class CycleResult:
    """Result of one cycle; ``missing`` counts the heights up to the tip that are still missing."""

    tip: int | None
    appended: int
    missing: int


class Follower:
    """Appends blocks received from a node that are missing from a ledger, in height order.

    All progress is stored in the ledger, so a new follower resumes where the last one stopped.
    """

    def __init__(self, ledger: Ledger, block_replies: str, tx_replies: str):
        self.ledger = ledger
        self._block_replies = block_replies
        self._tx_replies = tx_replies
        self._backlog = BacklogOutputs()

    def run(
        self,
        blocks_per_cycle: int = BLOCKS_PER_CYCLE,
        pause_seconds: float = POLL_INTERVAL_SECONDS,
        until_caught_up: bool = False,
        growing: bool = False,
    ) -> CycleResult:
        """Run cycles indefinitely, or until no complete block is left to append.

        Whenever the follower has caught up, the ``missing_ranges`` table lists the remaining gaps.

        Every cycle scans the stored tables, so with a fixed batch size the cost is proportional to
        backlog length times table size. With ``growing``, the batch size doubles after each full
        cycle and resets to ``blocks_per_cycle`` once caught up. Large batches reference too many
        hashes for row group pruning, so under the follow rules they share one scan of outputs.
        """
        last_reported, batch_size = None, blocks_per_cycle
        with self._backlog if growing else nullcontext():
            while True:
                result = self.cycle(batch_size)
                if result.appended < batch_size:
                    batch_size = blocks_per_cycle
                    self._backlog.discard()
                    if last_reported != (result.tip, result.missing):
                        last_reported = (result.tip, result.missing)
                        self._report_missing(result.tip)
                    if until_caught_up:
                        return result
                elif growing and 2 * batch_size <= MAX_BLOCKS_PER_CYCLE:
                    batch_size *= 2
                sleep(pause_seconds)

    def cycle(self, blocks: int = BLOCKS_PER_CYCLE) -> CycleResult:
        """Append the lowest missing heights whose replies are complete, in one commit.

        The node's tip and the number of missing heights are logged and stored in the ledger
        properties ``source_tip`` and ``backlog``. The session's SQL views are then refreshed.
        """
        with self.ledger.transaction() as transaction:
            inbox.ingest_landed_files(
                transaction, self._block_replies, self._tx_replies
            )
            tip = inbox.source_tip(transaction)
            appended_count = _append_lowest_missing_blocks(
                transaction, blocks, self._backlog
            )
            missing_count = gaps.read_status(
                transaction.read("blocks"), tip
            ).missing_count
            transaction.properties["backlog"] = missing_count
        log.info(
            "tip %s: appended %d blocks, %d heights missing",
            tip,
            appended_count,
            missing_count,
        )
        merge_small_loads(self.ledger)
        self.ledger.register_views()
        return CycleResult(tip, appended_count, missing_count)

    def _report_missing(self, tip: int | None) -> None:
        snapshot = self.ledger.snapshot()
        ranges = gaps.missing_ranges(
            snapshot.read("blocks"), snapshot.read("summaries"), tip
        )
        self.ledger.publish("missing_ranges", ranges)


def _append_lowest_missing_blocks(
    transaction: Transaction, count: int, backlog: BacklogOutputs
) -> int:
    """Append up to ``count`` of the lowest missing blocks and return the number appended.

    The batch is selected by height alone, so only its blocks are read, regardless of backlog size.
    """
    ready_heights = transaction.scan("ready_blocks").select("height", "load")
    # Use a sort-merge join: a broadcast would collect all stored heights to the driver each cycle.
    pending_heights = gaps.absent(
        ready_heights, transaction.read("blocks").hint("merge")
    )
    with Scratch(transaction.spark) as scratch:
        batch = scratch.stage(
            pending_heights.orderBy("height").limit(count), newest=F.max("load")
        )
        if batch.rows:
            batch_heights = broadcast_staged_if_small(batch.select("height"))
            blocks = scratch.stage(
                transaction.read("ready_blocks", among=batch_heights)
            )
            may_have_more = batch.rows == count < transaction.row_count("ready_blocks")
            if may_have_more and get_snapshot_rules(transaction) is Rules.FOLLOW:
                backlog.search_once(transaction.mark())
            candidates = backlog.candidates(transaction, batch.measures["newest"])
            ingest.append_blocks(transaction, blocks.frame, candidates)
        else:
            transaction.truncate("ready_blocks")
    return batch.rows


def fetch_blocks_by_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the missing blocks from the node's replies and list their transactions in order.

    Writes the ``complete_blocks`` and ``missing_transactions`` tables to the job's store.
    """
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, "fetched-blocks")
    with store.transaction() as transaction:
        inbox.ingest_replies(
            transaction, dataset["block_replies"], dataset["tx_replies"]
        )
        pending_summaries = gaps.absent(
            transaction.read("summaries"), dataset["blocks"]
        )
        tx_replies = transaction.read("tx_replies")
        transaction.publish(
            complete_blocks=assembly.complete_blocks(pending_summaries, tx_replies),
            missing_transactions=assembly.missing_transactions(
                pending_summaries, tx_replies
            ),
        )
    exploded_txs = store.read("complete_blocks").selectExpr(
        "*", "posexplode(txs) as (tx_pos, tx)"
    )
    return format_for_display(
        exploded_txs,
        "height",
        "tx_pos",
        "hash as block_hash",
        "tx.txid",
        "tx.size as txsize",
        "size(tx.vin) as ins",
        "size(tx.vout) as outs",
        "aggregate(tx.vout.value, 0L, (total, value) -> total + value) as value_total",
    )


def follow_round(
    spark: SparkSession, data_dir: str, blocks: int = BLOCKS_PER_CYCLE
) -> DataFrame:
    """Run one cycle on the stored tables and return per-table row counts for each new block."""
    follower = _create_follower(spark, data_dir)
    before = follower.ledger.snapshot()
    follower.cycle(blocks)
    return format_for_display(rows_added_per_block(follower.ledger.snapshot(), before))


def follow_catch_up(
    spark: SparkSession,
    data_dir: str,
    blocks_per_cycle: int = BLOCKS_PER_CATCH_UP_CYCLE,
) -> DataFrame:
    """Run the follower until every complete block is stored and return the resolved spends.

    All replies have already landed, so cycles run back to back with an increasing batch size.
    """
    follower = _create_follower(spark, data_dir)
    follower.run(blocks_per_cycle, pause_seconds=0, until_caught_up=True, growing=True)
    return format_for_display(follower.ledger.views()["spent"])


def rows_added_per_block(current: Snapshot, before: Snapshot) -> DataFrame:
    """Return the blocks added since ``before``, with their row counts under the follow rules.

    Assumes a single cycle has run between the two snapshots.
    """
    blocks = ingest.get_increment(current, before, "blocks")
    nested_blocks = current.read("ready_blocks").join(
        blocks.new.selectExpr("id as height"), "height"
    )
    spent = (
        ingest.get_increment(current, before, "spent")
        .new.select(*NAMED_OUTPOINT, "value")
        .distinct()
    )
    inputs = attach(
        flatten.inputs(nested_blocks, Rules.FOLLOW), spent, *NAMED_OUTPOINT, how="left"
    )
    trxs = ingest.get_increment(current, before, "trxs").new
    tagged_rows = union_by_name(
        trxs.selectExpr("block_id as id", "true as is_trx"),
        flatten.outputs(nested_blocks).selectExpr("height as id", "true as is_output"),
        inputs.selectExpr(
            "height as id", "true as is_input", "cast(value as bigint) as value"
        ),
    )
    counts = tagged_rows.groupBy("id").agg(
        F.expr("count(is_trx) as trxs_rows"),
        F.expr("count(is_output) as output_rows"),
        F.expr("count(is_input) as input_rows"),
        F.expr("count(value) as spent_rows"),
        F.expr("coalesce(sum(value), 0) as spent_value"),
    )
    return blocks.new.drop("load").join(counts, "id")


def _create_follower(spark: SparkSession, data_dir: str) -> Follower:
    dataset = Dataset(spark, data_dir)
    ledger = create_imported_ledger(spark, data_dir, Rules.FOLLOW, with_spent=False)
    return Follower(ledger, dataset.path("block_replies"), dataset.path("tx_replies"))
